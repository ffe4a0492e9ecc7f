from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import unix_seconds

from roadpulse.analytics.readings import enrich_messages, message_validation_errors
from roadpulse.functions import clock, geo, payloads
from roadpulse.functions.congestion import (
    congestion_index,
    status_color,
    traffic_status,
)
from roadpulse.functions.names import street_keys
from tests.helpers import timestamp_at, make_df


def test_congestion_index_and_status_boundary_values(spark):
    cases = {
        (20.0, 50.0): (60.0, "Embouteillage"),
        (25.0, 50.0): (50.0, "Embouteillage"),
        (40.0, 50.0): (20.0, "Modere"),
        (45.0, 50.0): (10.0, "Fluide"),
        (60.0, 50.0): (-20.0, "Fluide"),
        (10.0, 0.0): (0.0, "Fluide"),
        (10.0, -1.0): (0.0, "Fluide"),
        (None, None): (0.0, "Fluide"),
        (None, 50.0): (None, "Embouteillage"),
    }
    df = make_df(spark, cases, "current_speed double, free_flow_speed double")
    result_df = df.withColumn("congestion_index", congestion_index()).withColumn(
        "status", traffic_status()
    )
    assert {row[:2]: row[2:] for row in result_df.collect()} == cases


def test_unknown_status_defaults_to_free_flow_color(spark):
    cases = {"Embouteillage": [220, 20, 60, 160], "Modere": [255, 165, 0, 160]}
    cases |= dict.fromkeys(["Fluide", "?", None], [34, 139, 34, 160])
    assert (
        dict(
            make_df(spark, zip(cases), "status string")
            .select("status", status_color())
            .collect()
        )
        == cases
    )


def test_parse_coords_accepts_only_two_plain_decimals(spark):
    cases = {
        "33.5,-7.25": (33.5, -7.25),
        " 1 , -0 ": (1.0, 0.0),
        "95,200": (95.0, 200.0),
    }
    invalid = [
        "33.5",
        "1,2,3",
        "1.,2",
        ".5,2",
        "+1,2",
        "1e1,2",
        "1 1,2",
        "1,2\n",
        "\t1,2",
        "١,٢",
        "x,y",
        "",
        None,
    ]
    cases |= dict.fromkeys(invalid, (None, None))
    result_df = make_df(spark, zip(cases), "coords string").withColumns(
        geo.parse_coords()
    )
    assert {row.coords: row[1:] for row in result_df.collect()} == cases


def test_zones_use_exact_decimal_arithmetic(spark):
    rng = Random(0)
    coords = [
        "0.29",
        "-47.8013",
        "-47.80",
        "-0.000",
        "7",
        "-7",
        "-0." + "0" * 50 + "1",
        "0.28" + "9" * 50,
    ]
    for _ in range(300):
        decimals = "".join(rng.choices("0001599", k=rng.randint(1, 6)))
        coords.append(f"{rng.choice(['', '-'])}{rng.randrange(200):02}.{decimals}")
    result_df = make_df(
        spark, [(f" {coord}, {coord} ",) for coord in coords], "coords string"
    ).withColumns(geo.zone_columns())
    assert [row[1:] for row in result_df.collect()] == [
        (math.floor(100 * Fraction(coord)),) * 2 for coord in coords
    ]


def test_great_circle_distances(spark):
    endpoints = [
        (0, 0, 0, 90),
        (0, 179.5, 0, -179.5),
        (90, 0, -90, 0),
        (90, 10, 90, -70),
    ]
    result_df = make_df(
        spark, endpoints, "a double, b double, c double, d double"
    ).select(geo.great_circle_m("a", "b", "c", "d"))
    meters_per_degree = geo.EARTH_RADIUS_M * math.pi / 180
    assert [row[0] for row in result_df.collect()] == pytest.approx(
        [90 * meters_per_degree, meters_per_degree, 180 * meters_per_degree, 0],
        abs=1e-6,
    )


def test_calendar_parts_use_utc_regardless_of_session_timezone(splitting):
    rng = Random(0)
    timestamps = [
        datetime.fromtimestamp(rng.uniform(0, 4.1e9), UTC) for _ in range(200)
    ]
    timestamps += [timestamp_at(120), timestamp_at(120) - timedelta.resolution]
    result_df = make_df(splitting, zip(timestamps), "t timestamp").select(
        *clock.date_parts("t").values(),
        *clock.calendar_parts("t").values(),
        clock.week_start("t"),
        clock.format_utc("t"),
        unix_seconds(clock.slot_start("t", 900)),
        clock.time_of_day_angle("t"),
    )
    for t, row in zip(timestamps, result_df.collect(), strict=True):
        assert row[:6] == (
            t.year,
            t.month,
            t.day,
            t.hour,
            t.isoweekday() % 7 + 1,
            int(t.weekday() >= 5),
        )
        assert row[6:9] == (
            t.date() - timedelta(t.weekday()),
            f"{t:%Y-%m-%d %H:%M:%S}",
            t.timestamp() // 900 * 900,
        )
        assert row[9] == pytest.approx(2 * math.pi * (t.hour + t.minute / 60) / 24)


def test_from_epoch_floors_seconds_and_returns_null_on_overflow(spark):
    cases = {1.999: 1, -0.5: -1, 1e300: None, -1e18: None, None: None}
    result_df = make_df(spark, zip(cases), "seconds double").select(
        "seconds", unix_seconds(clock.from_epoch("seconds"))
    )
    assert dict(result_df.collect()) == cases


def test_street_keys_normalizes_and_deduplicates_names(spark):
    names = [
        "Quai_de__l'ÉTANG ",
        " quai de l'étang",
        "Quai de l'Etang",
        "_ _",
        "",
        None,
    ]
    result_df = make_df(spark, [(names,), (None,)], "names array<string>").select(
        street_keys("names")
    )
    assert [row[0] for row in result_df.collect()] == [
        ["quai de l'étang", "quai de l'etang"],
        None,
    ]


def test_payloads_are_parsed_strictly(spark):
    # All payloads, including the malformed ones, are synthetic.
    common_fields = (
        b'"avenue": "A", "coords": "1,2", "timestamp": 9, "free_flow_speed": 50'
    )
    cases = {
        b'{"current_speed": 4e1, "extra": {"current_speed": 1},\n %s} '
        % common_fields: (40.0, []),
        b'{"current_speed": -1, %s}' % common_fields: (-1.0, ["negative_speed"]),
        b'{"current_speed": "40", %s}' % common_fields: (None, ["no_speed"]),
        b'{"current_speed": "", %s}' % common_fields: (None, ["no_speed"]),
        b'{"current_speed": "NaN", %s}' % common_fields: (None, ["no_speed"]),
        b'{"current_speed": [40], %s}' % common_fields: (None, ["no_speed"]),
        b'{"Current_Speed": 40, %s}' % common_fields: (None, ["no_speed"]),
        b"{}": (
            None,
            ["no_avenue", "bad_coords", "no_timestamp", "no_speed", "no_free_flow"],
        ),
        b"": (None, ["empty"]),
        None: (None, ["empty"]),
    }
    valid_json = b'{"current_speed": 40}'
    malformed = [
        valid_json[:-1],
        valid_json + b"x",
        valid_json * 2,
        valid_json + b",{}",
        valid_json + b",{}]",
        b"[%s]" % valid_json,
        b"null",
        b" ",
    ]
    malformed += [
        b'{"current_speed": NaN}',
        b"{'current_speed': 40}",
        b'{"avenue": "\xff"}',
    ]
    cases |= dict.fromkeys(malformed, (None, ["malformed"]))
    messages = make_df(
        spark,
        [
            (message_id, timestamp_at(0), payload)
            for message_id, payload in enumerate(cases)
        ],
        "reading_messages",
    )
    result_df = enrich_messages(messages).select(
        "message_id", "current_speed", message_validation_errors()
    )
    assert dict(zip(cases, (row[1:] for row in sorted(result_df.collect())))) == cases


def test_encode_preserves_nulls_accents_and_quotes(spark):
    df = make_df(spark, [('Quai "É"\n', None)], "avenue string, speed double")
    assert json.loads(df.select(payloads.encode(*df.columns)).first()[0]) == {
        "avenue": 'Quai "É"\n',
        "speed": None,
    }
