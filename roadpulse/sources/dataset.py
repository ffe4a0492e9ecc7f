"""Schemas and readers for the input tables, each stored as ``<data_dir>/<table_name>.parquet`` (file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructType

SCHEMAS = {
    "speed_history": (
        "reading_id bigint, avenue string, coords string, event_time timestamp, "
        "current_speed double, free_flow_speed double, confidence double"
    ),
    "reading_messages": "message_id bigint, arrived_at timestamp, payload binary",
    "flow_responses": (
        "response_id bigint, poller_id bigint, avenue string, received_at timestamp, "
        "http_status int, body string"
    ),
    "watch_points": "avenue string, coords string",
    "avenue_links": "src string, dst string",
    "road_nodes": "node_id bigint, lat double, lon double, node_kind string",
    "road_segments": (
        "segment_id bigint, u bigint, v bigint, road_names array<string>, "
        "road_class string, max_kmh int, length_m double"
    ),
    "wanted_roads": "road_name string",
    "watch_areas": "area_id bigint, min_lat double, min_lon double, max_lat double, max_lon double",
    "trip_requests": "request_id bigint, origin_node bigint, destination_node bigint",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema declared for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load the input table ``table_name`` from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Load readings from a history table, the speed layer's data lake, the master table or a gold table."""
    df = spark.read.parquet(path)
    id_cols = [
        name for name in ("reading_id", "message_id", "source_id") if name in df.columns
    ]
    return df.withColumn("reading_id", coalesce(*id_cols)).select(
        StructType.fromDDL(SCHEMAS["speed_history"]).names
    )
