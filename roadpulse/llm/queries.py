"""Predefined queries with the signature ``query(spark, data_dir)``, over these tables in a data directory:

``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, quality and toxic (0 or 1), for a subset of the documents
``pages``       page_id, url, html
``embeddings``  vec_id, embedding

Constants ending in ``_SQL`` are the equivalent DuckDB queries.
"""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, floor, length, log2, size

from roadpulse.llm.exact_duplicates import content_digest, find_exact_duplicates
from roadpulse.llm.main_text import main_text
from roadpulse.llm.mixing import mix_sources
from roadpulse.llm.near_duplicates import find_near_duplicates
from roadpulse.llm.quality import QualityClassifier
from roadpulse.llm.segmentation import SegmentationSampler
from roadpulse.llm.token_store import read_token_store, write_token_store
from roadpulse.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from roadpulse.llm.toxicity import score_toxicity
from roadpulse.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from roadpulse.llm.vector_search import find_nearest_neighbors
from roadpulse.llm.words import word_count
from roadpulse.sources.dataset import table_path
from roadpulse.workspace import new_folder, store

# Classification threshold: scores at or above it are predicted positive.
DECISION_SCORE = 0.5
# Maximum number of copies of a document in a mix, and the number of segmentations sampled per document.
EPOCHS = 3
URL_RULES = (
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def assign_round_robin_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign weights 1, 2, 3, 1, ... to the sources, sorted by code point with nulls last."""
    sources = [source for (source,) in docs.select("source").distinct().collect()]
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)),
            itertools.cycle((1, 2, 3)),
        )
    )


def quality_score(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Return the score of a classifier trained on two thirds of the labels, with log-bucketed ``n_chars`` as metadata."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_in_fold(1, of=3))
    return QualityClassifier.train(
        docs, labels, metadata=[floor(log2("n_chars"))]
    ).score()


def sample_segmentations(docs: DataFrame) -> DataFrame:
    sampled = SegmentationSampler(resolve_tokenizer_path("piece_bpe_32k.model")).encode(
        docs, samples=EPOCHS
    )
    return sampled.withColumn("n_pieces", size("piece_ids"))


def build_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus by source weight, targeting its original size, and report the words ``taken`` per document."""
    docs = read_table(spark, data_dir, "documents")
    word_counts = store(
        docs.select("doc_id", "source", word_count("text").alias("words")),
        "word-counts",
    )
    mix = mix_sources(
        word_counts,
        assign_round_robin_weights(word_counts),
        col("words"),
        max_epochs=EPOCHS,
    )
    sampled_word_count = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "copies",
        "row.source",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a new token store and return each one's offset, token count and checksum."""
    path = new_folder(spark, "token-store")
    encoder = TextEncoder(resolve_tokenizer_path("word_bpe_49k.json"), end_id=1)
    write_token_store(read_table(spark, data_dir, "documents"), path, encoder)
    n_tokens = expr("length(token_ids) div 4").alias("n_tokens")
    stored = read_token_store(spark, path, packed=True)
    return stored.select(
        "doc_id", "start", n_tokens, crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a fifth of them out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = _is_in_fold(0, of=5)
    scored = score_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _predict_holdout(scored, is_holdout, col("score"))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, each with a round-trip decoding check."""
    return sample_segmentations(read_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text(col("html")).alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group, using 5-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(words[first:first + 4], ' ') FOR first IN generate_series(1, greatest(len(words) - 4, 1))]
    )) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT src, dst FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's exact-duplicate group and content hash, ignoring whitespace."""
    docs = read_table(spark, data_dir, "documents")
    return find_exact_duplicates(
        docs, carried=[content_digest("text").alias("text_sha256")]
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(str(tuple(rule.values())) for rule in URL_RULES)}),
urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding a third of them out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return _predict_holdout(
        docs, _is_in_fold(1, of=3), quality_score(spark, docs, data_dir)
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbors of every hundredth embedding, searching the full table."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbors(vectors, vectors.filter("vec_id % 100 = 0"), count=10)


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _predict_holdout(docs: DataFrame, is_holdout: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= DECISION_SCORE).cast("int"))
