"""Synthetic town dataset covering query edge cases. The malformed payloads are also synthetic.

Timestamps are coarse-grained so that ties and exact boundary values are common. IDs are uncorrelated with time
and may be negative. The data is skewed: one avenue has a third of the readings, and one reading has many duplicates.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from roadpulse.sources.dataset import SCHEMAS, table_path
from tests.helpers import make_arrow_table, timestamp_at

_AVENUES = ["Ring_Road"] * 6 + [
    "Rue_A",
    "Rue_B",
    "Quai_É",
    "RUE_A",
    "Rue  B ",
    "",
    'Say_"Hi"',
    "Ａ",
    "😀",
    None,
]
_ROADS = [
    "Ring Road",
    "Rue A",
    "rue  a",
    "Rue B",
    "Quai É",
    "Quai E",
    "Side Street",
    "Ａ",
    "😀",
    " ",
    "",
    None,
]
_VALID_COORDS = [
    "0.29,-0.0101",
    " 0.2999 , -0.01 ",
    "0.3,0",
    "0.295,-0.000",
    "-0.001,0.004",
    "95,200",
]
_MALFORMED_COORDS = [
    "0.29",
    "0.29,",
    "1e1,2",
    "+1,2",
    ".5,1",
    "1,2,3",
    "0.29,0.01\n",
    "\t1,2",
    "north,west",
    "",
    None,
]
_SPEEDS = [5.0, 10.0, 20.0, 25.0, 25.0, 30.0, 40.0, 47.5, 50.0, 60.0, 0.0, -1.0, None]
_FREE_FLOW_SPEEDS = [50.0] * 7 + [80.0, 0.0, -1.0, None]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"17",
    b"null",
    b"poller awake",
    b'[{"avenue": "Rue_A", "timestamp": 1766959200, "current_speed": 1}]',
    b'{"avenue": "Rue_A", "timestamp": 1766959200, "current_speed": 1',
    b'{"avenue": "Rue_A", "timestamp": 1766959200, "current_speed": 1} and more',
    b'{"avenue": "Rue_\xe9", "timestamp": 1766959200, "current_speed": 1}',
    b"{'avenue': 'Rue_A'}",
]
_MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "{}",
    "<html>Back soon</html>",
    '{"flowSegmentData": null}',
    '{"flowSegmentData": 5}',
    '{"flowSegmentData": ""}',
    '{"flowSegmentData": [{"currentSpeed": 3}]}',
    '{"flowSegmentData": {}}',
    '{"flowSegmentData": {"currentSpeed": 3}',
    '{"other": {"flowSegmentData": null}}',
]
_GRID_SIZE = 6


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    nodes = _ids(rng, _GRID_SIZE * _GRID_SIZE)
    endpoints = [*nodes, None, 7]
    return {
        "speed_history": _generate_history(rng),
        "reading_messages": _generate_messages(rng),
        "flow_responses": _generate_responses(rng),
        "watch_points": list(
            zip(
                ["Ring_Road", "Rue_A", *map(str, range(20))],
                _VALID_COORDS + _MALFORMED_COORDS[:-1],
            )
        ),
        "avenue_links": [
            tuple(rng.choices([*_AVENUES[4:], "Unheard"], k=2)) for _ in range(36)
        ],
        "road_nodes": [
            (
                node,
                0.288 + i // _GRID_SIZE * 0.003,
                -0.012 + i % _GRID_SIZE * 0.003,
                None,
            )
            for i, node in enumerate(nodes)
        ][2:],
        "road_segments": _generate_segments(rng, nodes),
        "wanted_roads": [
            ("Ring Road",),
            ("Ring Road",),
            ("Rue A",),
            ("Rue_B",),
            ("quai é",),
            (" ",),
            (None,),
        ],
        "watch_areas": [
            (1, 0.29, -0.0101, 0.3, 0.0),
            (2, 0.3, 0.0, 0.3, 0.0),
            (3, -1e9, -1e9, 1e9, 1e9),
            (4, 0.28, -0.02, 0.295, -0.005),
            (5, 0.4, -1.0, 0.2, 1.0),
            (6, None, -1.0, 1.0, 1.0),
        ],
        "trip_requests": [
            *((i, *rng.choices(endpoints, k=2)) for i in range(60)),
            *((60 + i, nodes[3], nodes[30]) for i in range(30)),
            (100, 7, 7),
            (101, None, None),
        ],
    }


def _ids(rng: Random, count: int) -> list[int]:
    return rng.sample(range(-(2**61), 2**61), count)


def _generate_coords(rng: Random) -> str | None:
    return rng.choice(_VALID_COORDS * 6 + _MALFORMED_COORDS)


def _generate_minute_offset(rng: Random) -> float:
    day = rng.choice([0] * 8 + [-1, 7, 21])
    return day * 1_440 + rng.randrange(240) + rng.choice([0] * 6 + [1 / 60, 0.5 / 60])


def _generate_history(rng: Random) -> list[tuple]:
    rows = [
        (
            rng.choice(_AVENUES),
            _generate_coords(rng),
            timestamp_at(_generate_minute_offset(rng)) if rng.random() < 0.97 else None,
            rng.choice(_SPEEDS),
            rng.choice(_FREE_FLOW_SPEEDS),
            rng.choice([1.0] * 8 + [0.5, 95.0, None]),
        )
        for _ in range(700)
    ]
    rows += (
        [("Rue_A", _VALID_COORDS[0], timestamp_at(100), 20.0, 50.0, 1.0)] * 250
        + [(None,) * 6] * 3
        + rows[:20]
    )
    return [(reading_id, *row) for reading_id, row in zip(_ids(rng, len(rows)), rows)]


def _generate_messages(rng: Random) -> list[tuple]:
    rows = [
        (timestamp_at(_generate_minute_offset(rng)), payload)
        for payload in _MALFORMED_PAYLOADS
    ]
    for _ in range(450):
        minute = _generate_minute_offset(rng)
        fields = {
            "avenue": rng.choice([*_AVENUES, "New_Avenue"]),
            "coords": _generate_coords(rng),
            "timestamp": timestamp_at(minute).timestamp(),
            "current_speed": rng.choice(_SPEEDS),
            "free_flow_speed": rng.choice(_FREE_FLOW_SPEEDS),
            "confidence": 1,
        }
        if rng.random() < 0.1:
            fields[rng.choice(list(fields)[2:])] = rng.choice(
                [None, "12", "NaN", True, [1], {"confidence": 2}]
            )
        delays = [rng.choice([0] * 8 + [1, 3, 30, 31, -5, 3_000])]
        if rng.random() < 0.1:
            delays += rng.sample([0, 1, 1_440, 1_441, 2_880, 4_400], 3)
        for delay in delays:
            shuffled_fields = dict(
                rng.sample(
                    [*fields.items(), ("trace", {"avenue": delay})], len(fields) + 1
                )
            )
            payload_json = json.dumps(
                shuffled_fields,
                ensure_ascii=rng.random() < 0.5,
                indent=rng.choice([None, 1]),
            )
            rows.append((timestamp_at(minute + delay), payload_json.encode()))
    rows += [rows[-1]] * 200
    return [(message_id, *row) for message_id, row in zip(_ids(rng, len(rows)), rows)]


def _generate_responses(rng: Random) -> list[tuple]:
    bodies = list(_MALFORMED_BODIES)
    for _ in range(150):
        speeds = {
            "currentSpeed": rng.choice([*_SPEEDS, "40"]),
            "freeFlowSpeed": rng.choice(_FREE_FLOW_SPEEDS),
        }
        bodies.append(
            json.dumps(
                {
                    "flowSegmentData": {
                        **speeds,
                        "confidence": 1,
                        "shape": [{"currentSpeed": 1}],
                    }
                }
            )
        )
    rows = [
        (
            response_id,
            rng.randrange(3),
            rng.choice(_AVENUES[:-1]),
            timestamp_at(_generate_minute_offset(rng)),
            (
                200
                if body in _MALFORMED_BODIES
                else rng.choice([200] * 6 + [203, 500, None])
            ),
            body,
        )
        for response_id, body in zip(_ids(rng, len(bodies)), bodies)
    ]
    return rows + rng.choices(rows, k=30)


def _generate_segments(rng: Random, nodes: list[int]) -> list[tuple]:
    edges = [(nodes[5], nodes[5]), (nodes[8], 1), (1, 2), (2, 1), (3, 4)]
    for i, node in enumerate(nodes[:-1]):
        east_neighbors = [nodes[i + 1]] if (i + 1) % _GRID_SIZE else []
        for neighbor in east_neighbors + nodes[i + _GRID_SIZE : i + _GRID_SIZE + 1]:
            if neighbor != nodes[-1]:
                edges += rng.sample(
                    [(node, neighbor), (neighbor, node)], rng.choice([1, 2, 2])
                )
    edges += edges[5:12]
    return [
        (
            segment_id,
            *edge,
            rng.choice(
                [None, *(rng.choices(_ROADS, k=k) for k in (0, 1, 1, 1, 1, 2, 3))]
            ),
            None,
            rng.choice([30, 50, 0, None]),
            rng.choice([0.0, 300.0, 300.0, 333.3, 2_500.0]),
        )
        for segment_id, edge in zip(_ids(rng, len(edges)), edges)
    ]
