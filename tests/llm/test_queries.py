"""Integration tests for the corpus queries and pipeline on a complete dataset."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from tastelink.llm import queries, queries_sql
from tastelink.scratch import materialize
from tests.llm.corpus import edge_case_rows, table
from tests.support import assert_same_table, run_all

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PER_DOCUMENT_QUERIES = [
    "document_quality",
    "document_shards",
    "document_toxicity",
    "near_duplicate_documents",
    "personal_data",
    "repeated_passages",
    "source_mix",
]


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def given(data_dir):
    return lambda name: pd.read_parquet(f"{data_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def result(spark, data_dir):
    query_names = [*PER_DOCUMENT_QUERIES, "packed_pieces", "near_duplicate_vectors"]
    futures = run_all(
        lambda name: getattr(queries, name)(spark, data_dir).toArrow(), query_names
    )
    return lambda name: futures[name].result().to_pandas()


@pytest.mark.parametrize("name", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_document(result, given, name):
    assert sorted(result(name).doc_id) == sorted(given("documents").doc_id)


def test_returns_one_row_per_vector(result, given):
    assert sorted(result("near_duplicate_vectors").vec_id) == sorted(
        given("embeddings").vec_id
    )


def test_packing_is_within_one_percent_of_lower_bound(result, given):
    pieces = result("packed_pieces")
    assert sorted(pieces.query("piece == 0").doc_id) == sorted(
        given("documents").doc_id
    )
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 2048


def test_repeated_passages_match_reference_sql(result, given):
    with duckdb.connect() as connection:
        connection.register("documents", given("documents"))
        expected = pa.table(connection.sql(queries_sql.REPEATED_PASSAGES))
    assert_same_table(pa.table(result("repeated_passages")), expected)


def test_shards_include_sizes_and_checksums(result, given):
    for row in result("document_shards").merge(given("documents")).itertuples():
        text_bytes = row.text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert row.grown_shard in (row.shard, 8)


def test_pii_digests_and_counts_match_listed_spans(result):
    actual = result("personal_data")
    n_high_confidence = actual[["n_email", "n_ip", "n_card", "n_phone"]].sum(axis=1)
    high_confidence_only = actual[actual.spans.str.count(":") == 2 * n_high_confidence]
    digests = [
        hashlib.sha256(spans.encode()).hexdigest()
        for spans in high_confidence_only.spans
    ]
    assert list(high_confidence_only.base_sha256) == digests
    assert n_high_confidence.sum() > 0 and len(high_confidence_only) < len(actual)


def test_quality_predictions_match_labels(result, given):
    scored = result("document_quality").query("not base_failed").merge(given("labels"))
    assert (scored.kept == scored.quality).mean() > 0.98


def test_predicts_held_out_toxicity_without_label_leakage(
    spark, result, given, tmp_path
):
    labels = given("labels")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    scored = result("document_toxicity").merge(labels[held_out])
    assert scored.held_out.all()
    f1 = (
        2
        * (scored.predicted & scored.toxic).sum()
        / (scored.predicted + scored.toxic).sum()
    )
    assert f1 > 0.7

    labels.assign(toxic=labels.toxic ^ held_out).to_parquet(tmp_path / "labels.parquet")
    given("documents").to_parquet(tmp_path / "documents.parquet")
    rescored = queries.document_toxicity(spark, str(tmp_path)).toPandas()
    assert len(rescored.merge(result("document_toxicity"))) == len(rescored)


def test_each_stage_transforms_data_and_handles_edge_cases(
    spark, data_dir, given, result
):
    rows = [*given("documents").itertuples(index=False)]
    rows += [(*row, None, None, None) for row in edge_case_rows()]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA)
    outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    toxic_ids = Counter(result("document_toxicity").query("predicted == 1").doc_id)
    assert id_counts["toxicity"] == Counter(row[0] for row in rows) - toxic_ids
    texts = [row.text for row in outputs["simhash_near_dedup"]]
    assert (
        0.85 * len(outputs["toxicity"])
        < len(texts)
        == len(set(texts))
        < len(outputs["toxicity"])
    )
    assert id_counts["pii"] == id_counts["simhash_near_dedup"]
    for row in outputs["pii"]:
        assert not re.search(r"@|\d{12}", row.text) and row.n_chars == len(row.text)
    assert set(id_counts["mixing"].values()) == {1, 2} and set(
        id_counts["mixing"]
    ) < set(id_counts["pii"])
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.piece == 0)
        == id_counts["mixing"]
    )


def test_pipeline_handles_empty_tables(spark, given, tmp_path):
    for name in ("documents", "labels"):
        spark.createDataFrame(pa.table(given(name))[:0]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and packed_df.columns == [
        *queries.PLACEMENT,
        "token_ids",
    ]
