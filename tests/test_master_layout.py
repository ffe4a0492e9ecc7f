"""Tests for shuffle behavior and file layout when writing synthetic readings to the master table."""

from __future__ import annotations

from roadpulse.jobs import master
from roadpulse.sources.table import Table
from tests.helpers import list_data_files, make_df, make_message, make_reading


def test_master_table_writes_use_one_shuffle(spark, tmp_path, monkeypatch, capsys):
    master_path = f"{tmp_path}/master"
    shuffle_counts = []
    original_repartition = Table._gathered

    def repartition_spy(table, df):
        df = original_repartition(table, df)
        if table.path == master_path:
            df.explain("formatted")
            shuffle_counts.append(capsys.readouterr().out.count(") Exchange"))
        return df

    monkeypatch.setattr(Table, "_gathered", repartition_spy)
    history = make_df(
        spark, [make_reading(n, "A", n) for n in range(200)], "speed_history"
    )
    master.load_history(history, master_path, f"{tmp_path}/readings")
    master.merge_messages(
        make_df(spark, [make_message(1, "B", 0)], "reading_messages"),
        master_path,
        f"{tmp_path}/messages",
    )
    assert shuffle_counts == [1, 1]
    assert len(list_data_files(master_path)) == 2


def test_skewed_key_is_deduplicated_before_shuffle(splitting, tmp_path, monkeypatch):
    input_counts = []
    original_deduplicate = master._winners

    def deduplicate_spy(candidates):
        input_counts.append(candidates.count())
        return original_deduplicate(candidates)

    monkeypatch.setattr(master, "_winners", deduplicate_spy)
    rows = [*(make_reading(n, "A", 0) for n in range(500)), make_reading(500, "B", 0)]
    master.load_history(
        make_df(splitting, rows, "speed_history"),
        f"{tmp_path}/master",
        f"{tmp_path}/readings",
    )
    master_df = master.master_table(f"{tmp_path}/master").read(splitting)
    assert sorted(master_df.select("source_id", "merge_action").collect()) == [
        (499, "kept"),
        (500, "kept"),
    ]
    assert input_counts == [500, 2]
