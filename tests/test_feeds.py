"""Tests for feeds and sinks. Kafka tests cover only connector options and record conversion, without a broker."""

from __future__ import annotations

import json

from pyspark.sql.functions import lit, spark_partition_id

from roadpulse.sources.feeds import (
    ARRIVAL_ORDER,
    FolderFeed,
    KafkaFeed,
    from_kafka_records,
    from_messages,
    open_feed,
    to_kafka_records,
)
from roadpulse.sources.sinks import ConsoleSink, FeedSink, open_sink
from roadpulse.sources.table import Table
from roadpulse.streaming.replay import split_by_arrival_time
from tests.comparison import assert_same_rows
from tests.helpers import timestamp_at, make_df, make_message


def test_uris_resolve_to_matching_feeds_and_sinks():
    # The broker names are placeholders; no connection is made.
    kafka_feed = open_feed(
        "kafka://one:9092,two:9092/readings?startingOffsets=latest&kafka.client.id=me"
    )
    assert kafka_feed == KafkaFeed(
        "one:9092,two:9092",
        "readings",
        {"startingOffsets": "latest", "kafka.client.id": "me"},
    )
    assert kafka_feed.read_options["startingOffsets"] == "latest"
    assert set(kafka_feed.write_options) == {
        "kafka.bootstrap.servers",
        "topic",
        "kafka.client.id",
    }
    assert open_feed("hdfs:///feed?maxFilesPerTrigger=2") == FolderFeed(
        "hdfs:///feed", {"maxFilesPerTrigger": "2"}
    )
    assert open_sink("kafka://one:9092/alerts", "a int") == FeedSink(
        KafkaFeed("one:9092", "alerts")
    )
    assert open_sink("/scores", "a int") == Table("/scores", "a int")
    assert isinstance(open_sink("preview", "a int"), ConsoleSink)


def test_kafka_feed_defaults_to_earliest_offsets_and_tolerates_data_loss():
    options = KafkaFeed("one:9092", "readings").read_options
    assert (
        options.items()
        > {
            "subscribe": "readings",
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }.items()
    )


def test_kafka_round_trip_preserves_message_id_and_arrival_time(spark):
    messages = make_df(
        spark,
        [make_message(-7, "A", 0), (2**62, timestamp_at(0), None)],
        "reading_messages",
    )
    broker_fields = {
        "timestamp": lit(timestamp_at(9)),
        "offset": lit(1).cast("long"),
        "partition": lit(0),
    }
    assert_same_rows(
        from_kafka_records(to_kafka_records(messages).withColumns(broker_fields)),
        messages,
    )


def test_kafka_records_are_partitioned_by_avenue_and_sorted_by_arrival(splitting):
    messages = make_df(
        splitting,
        [make_message(n, "ABC"[n % 3], 0, arrival=-n) for n in range(60)],
        "reading_messages",
    )
    records = (
        to_kafka_records(messages.repartition(5))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    for offset, avenue in enumerate("ABC"):
        avenue_records = [record for record in records if record.key == avenue]
        assert [int(record.headers[0].value) for record in avenue_records] == list(
            range(offset, 60, 3)
        )[::-1]
        assert len({record.task for record in avenue_records}) == 1


def test_kafka_records_without_headers_get_unique_ids_in_offset_order(spark):
    rows = [
        (offset, partition, timestamp_at(0), b"{}")
        for offset in (0, 1, 2**40)
        for partition in (0, 1, 300)
    ]
    records = make_df(
        spark, rows, "offset bigint, partition int, timestamp timestamp, value binary"
    )
    null_headers = lit(None).cast("array<struct<key: string, value: binary>>")
    ids = [
        row.message_id
        for row in from_kafka_records(
            records.withColumn("headers", null_headers)
        ).collect()
    ]
    assert ids == sorted(set(ids))


def test_feed_round_trip_preserves_rows(spark, tmp_path):
    schema = "message_id bigint, avenue string, event_time timestamp, speed double"
    df = make_df(
        spark,
        [(1, 'Quai "É"', timestamp_at(5), 0.1 + 0.2), (2, None, None, None)],
        schema,
    )
    feed = FolderFeed(str(tmp_path))
    FeedSink(feed).append(df.withColumn("arrived_at", lit(timestamp_at(0))))
    assert_same_rows(from_messages(feed.read(spark), schema).select(df.columns), df)


def test_rows_without_message_id_can_be_published(spark, tmp_path):
    feed = FolderFeed(str(tmp_path))
    FeedSink(feed).append(make_df(spark, [("A",), ("B",)], "avenue string"))
    published = {
        row.message_id: json.loads(row.payload)["avenue"]
        for row in feed.read(spark).collect()
    }
    assert sorted(published.values()) == ["A", "B"]


def test_replay_delivers_each_message_once_in_arrival_order(spark):
    messages = make_df(
        spark,
        [make_message(-n, "A", 0, arrival=n // 7) for n in range(100)],
        "reading_messages",
    )
    batches = [
        sorted(batch.select(*ARRIVAL_ORDER).collect())
        for batch in split_by_arrival_time(messages, 4)
    ]
    assert all(10 < len(batch) < 40 for batch in batches)
    assert sum(batches, []) == sorted(messages.select(*ARRIVAL_ORDER).collect())
