"""Tests for the built-in corpus queries and the corpus pipeline, run on the sample data."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct, every
from tokenizers import Tokenizer

import corpus_pipeline
from roadpulse.llm import queries
from roadpulse.llm.tokenizing import resolve_tokenizer_path
from roadpulse.sources.dataset import table_path
from roadpulse.workspace import store
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_words
from tests.llm.test_vector_search import validate_and_compute_recall


def table(data_dir: str, name: str) -> pa.Table:
    arrow_table = pq.read_table(table_path(data_dir, name))
    return arrow_table.sort_by(arrow_table.schema.names[0])


def run_sql(statement: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, arrow_table in tables.items():
            connection.register(name, arrow_table)
        return pa.table(connection.sql(statement))


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "exact_duplicate_groups", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, medium_data, name):
    tables = {name: table(medium_data, name) for name in ("documents", "pages")}
    expected = run_sql(getattr(queries, f"{name.upper()}_SQL"), **tables)
    assert_same_rows(getattr(queries, name)(spark, medium_data), expected)


def test_source_mix_meets_all_targets(spark, medium_data):
    mix_pdf = (
        queries.build_source_mix(spark, medium_data).toPandas().sort_values("doc_id")
    )
    assert list(mix_pdf["size"]) == [
        len(split_words(text))
        for text in table(medium_data, "documents")["text"].to_pylist()
    ]
    source_totals = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5
    assert source_totals.target.sum() == pytest.approx(mix_pdf["size"].sum())


def test_token_store_contains_all_documents(spark, medium_data):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    offset = 0
    for row in table(medium_data, "documents").to_pylist():
        token_ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(queries.stored_token_ids(spark, medium_data).collect()) == expected


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [("quality_scores", "quality", 3, 1), ("toxicity_scores", "toxic", 5, 0)],
)
def test_classifiers_meet_per_class_recall_on_holdout_set(
    spark, large_data, query, label, folds, fold
):
    scored_pdf = getattr(queries, query)(spark, large_data).toPandas()
    assert list(scored_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in scored_pdf.doc_id
    ]
    holdout_pdf = scored_pdf[scored_pdf.held_out].merge(
        table(large_data, "labels").to_pandas()
    )
    # Low-quality documents generated from toxic text keep the toxic label even if no toxic words remain.
    holdout_pdf = holdout_pdf.query("quality == 1 or toxic == 0")
    assert (holdout_pdf.predicted == holdout_pdf[label]).groupby(
        holdout_pdf[label]
    ).mean().min() >= 0.95


def test_all_documents_have_lossless_segmentations(spark, medium_data):
    summary_df = queries.sampled_segmentations(spark, medium_data).agg(
        count_distinct("doc_id"), every("lossless")
    )
    assert summary_df.first() == (len(table(medium_data, "documents")), True)


def test_main_text_matches_article_element(spark, medium_data):
    pages = table(medium_data, "pages")["html"].to_pylist()
    articles = (re.search("(?s)<article>(.*)</article>", page)[1] for page in pages)
    expected = [
        " ".join(split_words(html.unescape(re.sub("<[^>]*>", " ", article))))
        for article in articles
    ]
    actual = sorted(queries.page_main_texts(spark, medium_data).collect())
    assert [row[2:] for row in actual] == [(text, len(text)) for text in expected]


def test_embedding_neighbors_meet_recall_target(spark, large_data):
    embeddings = np.array(table(large_data, "embeddings")["embedding"].to_pylist())
    neighbors = queries.embedding_neighbors(spark, large_data).collect()
    assert (
        validate_and_compute_recall(
            neighbors, embeddings, range(0, len(embeddings), 100)
        )
        >= 0.9
    )


def test_each_pipeline_stage_produces_expected_output(spark, medium_data):
    docs_df = queries.read_table(spark, medium_data, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, medium_data), name)
        stage_outputs.append(docs_df.toArrow())
        assert docs_df.columns == table(medium_data, "documents").schema.names
    quality_filtered, exact_deduped, near_deduped, mixed = (
        Counter(output["doc_id"].to_pylist()) for output in stage_outputs
    )

    labels_pdf = table(medium_data, "labels").to_pandas()
    assert (
        labels_pdf.doc_id.isin(quality_filtered) == labels_pdf.quality
    ).mean() > 0.99
    for statement, before, after in (
        (queries.EXACT_DUPLICATE_GROUPS_SQL, stage_outputs[0], exact_deduped),
        (queries.NEAR_DUPLICATE_GROUPS_SQL, stage_outputs[1], near_deduped),
    ):
        assert after == Counter(
            run_sql(f"FROM ({statement}) WHERE kept", documents=before)[
                "doc_id"
            ].to_pylist()
        )
        assert len(after) < len(before)
    assert set(mixed) < set(near_deduped) and 1 < max(mixed.values()) <= 3
    encoded_df = corpus_pipeline.run(spark, medium_data).where(
        "sample = 1 AND lossless"
    )
    assert (
        Counter(doc_id for (doc_id,) in encoded_df.select("doc_id").collect()) == mixed
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_stages_handle_nulls_duplicates_and_extra_columns(spark, small_data, texts):
    rows = [(len(text or ""), text, "en", "a", 1) for text in texts]
    rows += [(None, text, None, None, None) for text in texts]
    docs_df = documents(
        spark,
        rows * 2,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, docs_df, small_data)
        assert result_df.columns == docs_df.columns and set(result_df.collect()) <= set(
            docs_df.collect()
        )
    assert encode(spark, docs_df, small_data).where("sample = 1").count() == 2 * len(
        rows
    )
