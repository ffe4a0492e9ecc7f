from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

from pyspark.sql.functions import col, raise_error, sha2, when

from roadpulse.llm import exact_duplicates
from roadpulse.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words

LONG_TEXT = generate_text(Random(0), 60_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *("ab c", "a bc", " a  b c ", "abd", "ABC", "a\u00a0bc"),
    *(LONG_TEXT + "x", LONG_TEXT + "y", LONG_TEXT.replace(" ", "\n\n") + "x"),
    *["a third of all rows"] * 30,
    *(generate_text(Random(seed % 25), 12) for seed in range(40)),
]
# Also covers a fully duplicated row, an ID with two different texts, and null IDs.
ROWS = [
    *enumerate(TEXTS),
    (-1, "twice"),
    (-1, "twice"),
    (-2, "abd"),
    (-2, "own"),
    (None, "own"),
    (None, "alone"),
]


def deduplicate_brute_force(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(split_words(text))].append((doc_id, text))
    return [
        (
            doc_id,
            canonical_row[0],
            len(group),
            doc_id == canonical_row[0],
            canonical_row[1],
        )
        for group in groups.values()
        for canonical_row in [
            min(group, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        ]
        for doc_id, _ in group
    ]


def test_duplicate_groups_match_brute_force(either):
    actual = find_exact_duplicates(documents(either, ROWS)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        row[:4] for row in deduplicate_brute_force(ROWS)
    )


def test_keeps_one_row_per_group_and_preserves_columns(either):
    docs = documents(either, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        {(row[1], row[4]) for row in deduplicate_brute_force(ROWS)}
    )


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    rows = [(1, "same"), (2, "same"), (3, "sane"), (4, "same start")]
    guarded_digest = when(col("text") == "same", sha2("text", 256)).otherwise(
        raise_error("hashed in vain")
    )
    monkeypatch.setattr(exact_duplicates, "content_digest", lambda _: guarded_digest)
    result_df = find_exact_duplicates(documents(spark, rows), prefix_chars=4)
    assert dict(result_df.select("doc_id", "keep_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
