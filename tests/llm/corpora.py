"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadpulse.llm.words import WORD_PATTERN
from tests.helpers import make_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa ny".split()
VOCABULARY = [
    "".join(Random(seed).choices(_SYLLABLES, k=1 + seed % 4)) for seed in range(3_000)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "Ünï\u00a0cödé 😀 漢字\x00 e\u0301",
    "x" * 3_000,
    "<|endoftext|> it's\x0b1,984",
]
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "id row key size digest score label kept copies draw members words node part _word _bits _shards".split()


def generate_text(rng: Random, num_words: int) -> str:
    """Generate sentences with Zipf-like word frequencies, as in natural text."""
    words = [
        VOCABULARY[int(len(VOCABULARY) ** rng.random()) - 1] for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return make_df(spark, rows, schema).withColumns(
        dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra"))
    )
