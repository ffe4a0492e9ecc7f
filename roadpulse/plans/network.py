"""Query plans for the road network's topology: streets, intersections and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, size

from roadpulse.analytics import neighbors, network, streets
from roadpulse.jobs.graph_export import export_graph, load_graph
from roadpulse.plans.inputs import (
    HISTORY_SQL,
    LINKS_SQL,
    READINGS_SQL,
    STREETS_SQL,
    load_readings,
    status_sql,
    street_key_sql,
)
from roadpulse.sources.dataset import load
from roadpulse.sources.table import store
from roadpulse.workspace import new_folder

_WANTED_SQL = """wanted AS (
    SELECT u, v FROM road_segments
    WHERE EXISTS (SELECT 1 FROM wanted_roads WHERE list_contains(road_names, road_name)))"""
_FEEDS_SQL = f"""{STREETS_SQL},
feeds AS (
    SELECT a.street_key AS src_street, b.street_key AS dst_street, count(DISTINCT a.v) AS junctions,
           min(a.v) AS first_node
    FROM carried a JOIN carried b ON a.v = b.u AND a.street_key <> b.street_key GROUP BY ALL)"""
_RANKS_SQL = f"""{_FEEDS_SQL},
streets AS (
    SELECT street_key, (SELECT count(*) FROM feeds WHERE src_street = street_key) AS out_links,
           (SELECT count(*) FROM feeds WHERE dst_street = street_key) AS in_links
    FROM (SELECT DISTINCT street_key FROM carried)),
flows AS (
    FROM (SELECT src_street, dst_street, 1 / out_links AS part FROM feeds JOIN streets ON street_key = src_street
          UNION ALL SELECT street_key, street_key, 0 FROM streets)),
ranks(step, street_key, pagerank) AS (
    SELECT 0, street_key, 1::DOUBLE FROM streets
    UNION ALL
    SELECT step + 1, dst_street, 0.15 + 0.85 * sum(pagerank * part)
    FROM ranks JOIN flows ON street_key = src_street WHERE step < 10 GROUP BY step, dst_street)"""
_NODES_SQL = """nodes AS (
    SELECT DISTINCT node_id
    FROM (SELECT node_id FROM road_nodes UNION ALL SELECT unnest([u, v]) FROM road_segments))"""


def road_graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graph of the roads in ``wanted_roads``, reload it and return its adjacency lists."""
    path = new_folder(spark, "road-graph")
    export_graph(
        *(
            load(spark, data_dir, name)
            for name in ("road_segments", "road_nodes", "wanted_roads")
        ),
        path,
    )
    graph = load_graph(spark, path)
    return graph.adjacency.join(graph.vertices, col("src") == col("id"), "left").select(
        "src",
        "neighbors",
        size("neighbors").alias("out_degree"),
        isnotnull("id").alias("is_vertex"),
    )


ROAD_GRAPH_EXPORT_SQL = f"""
WITH {_WANTED_SQL}
SELECT u AS src, list(v ORDER BY v) AS neighbors, count(*)::INT AS out_degree,
       u IN (SELECT node_id FROM road_nodes) AS is_vertex
FROM wanted GROUP BY u"""


def road_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates, in-degree and out-degree of each intersection on the roads in ``wanted_roads``."""
    edges = network.select_edges_by_road_name(
        load(spark, data_dir, "road_segments"), load(spark, data_dir, "wanted_roads")
    )
    return network.vertices(edges, load(spark, data_dir, "road_nodes"))


ROAD_GRAPH_VERTICES_SQL = f"""
WITH {_WANTED_SQL}
SELECT node_id AS id, lat, lon, (SELECT count(*) FROM wanted WHERE u = node_id) AS out_degree,
       (SELECT count(*) FROM wanted WHERE v = node_id) AS in_degree
FROM road_nodes WHERE node_id IN (SELECT unnest([u, v]) FROM wanted)"""


def avenue_street_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each avenue name in the speed history to its road segments."""
    return streets.match_avenues(
        load(spark, data_dir, "speed_history"), load(spark, data_dir, "road_segments")
    )


AVENUE_STREET_MATCHING_SQL = f"""
WITH {STREETS_SQL},
avenues AS (
    SELECT avenue, {street_key_sql("avenue")} AS street_key, count(*) AS readings
    FROM speed_history WHERE avenue IS NOT NULL GROUP BY avenue)
SELECT avenue, street_key, readings, count(segment_id) AS segments, coalesce(sum(length_m), 0) AS length_m
FROM avenues LEFT JOIN carried USING (street_key) GROUP BY ALL"""


def street_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the directed street adjacency table."""
    return store(
        streets.adjacency(load(spark, data_dir, "road_segments")),
        new_folder(spark, "street-edges"),
    )


STREET_ADJACENCY_SQL = f"WITH {_FEEDS_SQL} SELECT * FROM feeds"


def map_avenue_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive links between monitored avenues from the road map and flag those in the manually maintained list."""
    derived_links = streets.derive_avenue_links(
        load(spark, data_dir, "watch_points"), load(spark, data_dir, "road_segments")
    )
    manual_links = neighbors.clean_links(
        load(spark, data_dir, "avenue_links")
    ).withColumn("is_listed", lit(True))
    return derived_links.join(manual_links, ["src", "dst"], "left").fillna(
        False, ["is_listed"]
    )


MAP_AVENUE_LINKS_SQL = f"""
WITH {_FEEDS_SQL}, {LINKS_SQL}
SELECT a.avenue AS src, b.avenue AS dst, junctions,
       EXISTS (FROM links WHERE links.src = a.avenue AND links.dst = b.avenue) AS is_listed
FROM feeds JOIN watch_points a ON src_street = {street_key_sql("a.avenue")}
JOIN watch_points b ON dst_street = {street_key_sql("b.avenue")}"""


def street_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each street's PageRank over ten iterations to identify arterial roads."""
    return streets.compute_street_pagerank(load(spark, data_dir, "road_segments"))


STREET_PAGERANK_SQL = f"""
WITH RECURSIVE {_RANKS_SQL}
SELECT street_key, out_links, in_links, pagerank FROM streets JOIN ranks USING (street_key) WHERE step = 10"""


def artery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest traffic status of each street with readings, ranked by descending PageRank."""
    return streets.get_ranked_street_statuses(
        load_readings(spark, data_dir), load(spark, data_dir, "road_segments")
    )


ARTERY_STATUS_SQL = f"""
WITH RECURSIVE {_RANKS_SQL}, {READINGS_SQL},
latest AS (
    SELECT *, {street_key_sql("avenue")} AS street_key FROM readings
    QUALIFY row_number() OVER (PARTITION BY street_key ORDER BY event_time DESC, reading_id DESC) = 1)
SELECT street_key, pagerank, event_time, congestion_index, {status_sql("congestion_index")} AS status,
       row_number() OVER (ORDER BY round(pagerank, 6) DESC, street_key) AS position
FROM ranks JOIN latest USING (street_key) WHERE step = 10"""


def upgrade_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank streets by congestion delay to prioritize road upgrades."""
    return streets.rank_streets_by_delay(
        load(spark, data_dir, "speed_history"), load(spark, data_dir, "road_segments")
    )


UPGRADE_PRIORITIES_SQL = f"""
WITH {HISTORY_SQL}, {STREETS_SQL},
losses AS (
    SELECT {street_key_sql("avenue")} AS street_key, count(*) AS readings,
           count(DISTINCT event_time::DATE) FILTER (current_speed <= free_flow_speed / 2) AS jam_days,
           avg(greatest(3600 / current_speed - 3600 / free_flow_speed, 0)) AS loss_per_km
    FROM history WHERE event_time IS NOT NULL AND current_speed > 0 AND free_flow_speed > 0 GROUP BY ALL),
lengths AS (SELECT street_key, sum(length_m) / 1000 AS length_km FROM carried GROUP BY ALL)
SELECT *, loss_per_km * length_km AS lost_seconds,
       row_number() OVER (ORDER BY round(lost_seconds, 6) DESC, street_key) AS position
FROM losses JOIN lengths USING (street_key)"""


def two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the avenues reachable from each avenue within two hops."""
    return neighbors.find_reachable_avenues(load(spark, data_dir, "avenue_links"))


TWO_HOP_REACH_SQL = f"""
WITH {LINKS_SQL}
SELECT * FROM downstream
UNION SELECT name, name, 0 FROM (SELECT unnest([src, dst]) AS name FROM avenue_links) WHERE name IS NOT NULL"""


def intersection_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each intersection's PageRank centrality in the directed road graph."""
    return network.compute_node_centrality(
        load(spark, data_dir, "road_nodes"), load(spark, data_dir, "road_segments")
    )


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the road graph."""
    return network.find_weak_components(
        load(spark, data_dir, "road_nodes"), load(spark, data_dir, "road_segments")
    )


ROAD_COMPONENTS_SQL = f"""
WITH RECURSIVE {_NODES_SQL},
ways AS (SELECT unnest([u, v]) AS a, unnest([v, u]) AS b FROM road_segments),
lowest(node_id, component_id) USING KEY (node_id) AS (
    SELECT node_id, node_id FROM nodes
    UNION ALL
    SELECT b, min(l.component_id)
    FROM lowest l JOIN ways ON a = l.node_id JOIN recurring.lowest known ON b = known.node_id
    WHERE l.component_id < known.component_id GROUP BY b)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest"""


def road_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag those with incoming but no outgoing edges as traps."""
    return network.find_strong_components(
        load(spark, data_dir, "road_nodes"), load(spark, data_dir, "road_segments")
    )


ROAD_STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {_NODES_SQL},
reaches(a, b) AS (SELECT node_id, node_id FROM nodes UNION SELECT a, v FROM reaches JOIN road_segments ON b = u),
members AS (
    SELECT x.a AS node_id, min(x.b) AS component_id, count(*) AS component_size
    FROM reaches x JOIN reaches y ON x.a = y.b AND x.b = y.a GROUP BY ALL),
crossings AS (
    SELECT s.component_id AS leaves, e.component_id AS enters
    FROM road_segments JOIN members s ON u = s.node_id JOIN members e ON v = e.node_id
    WHERE s.component_id <> e.component_id)
SELECT *, component_id IN (SELECT enters FROM crossings EXCEPT SELECT leaves FROM crossings) AS is_trap
FROM members"""
