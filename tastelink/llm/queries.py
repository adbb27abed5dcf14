"""Queries that run the corpus operators with production settings on a data directory's tables.

Each query covers every row of its input table and replaces large outputs with digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelink.llm.batches import prepare_for_texts
from tastelink.llm.embedding_dedup import embedding_groups
from tastelink.llm.mixing import mixing_plan
from tastelink.llm.packing import pack_pieces, token_pieces
from tastelink.llm.pii import SpanModel, find_personal_data, fit_span_model
from tastelink.llm.pii_candidates import STRICT_PATTERNS
from tastelink.llm.pii_examples import generate_synthetic_examples
from tastelink.llm.quality import fit_log_ratios, score_quality
from tastelink.llm.sharding import assign_shards, shard_for_key
from tastelink.llm.simhash import simhash_groups
from tastelink.llm.substring_dedup import remove_repeated_passages
from tastelink.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tastelink.sources.tables import table_path, repartition_small_scan

MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}
N_SHARDS = 8
SPAN_EXAMPLES = 6000
PLACEMENT = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings` or `conversations`."""
    return repartition_small_scan(
        prepare_for_texts(spark).read.parquet(table_path(data_dir, name))
    )


def is_held_out() -> Column:
    """Return a predicate for the quarter of documents held out for toxicity evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity lexicon on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def build_span_model(spark: SparkSession) -> SpanModel:
    """Fit the PII model on synthetic examples, since the tables have no span annotations."""
    return fit_span_model(generate_synthetic_examples(spark, SPAN_EXAMPLES))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = token_pieces(documents).withColumn("ids_crc32", F.crc32("token_ids"))
    return pack_pieces(pieces.drop("token_ids"), documents.count()).select(*PLACEMENT)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine threshold 0.9 and the first vector in its group."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix sized at 150% of the corpus."""
    plan = mixing_plan(read_corpus_table(spark, data_dir, "documents"), **MIX)
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping first occurrences, and return counts and text digests."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalised_text = F.trim(F.regexp_replace("text", r"\s(?:\s++|(?<! ))", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document on heuristic rules and similarity to documents labelled high quality."""
    documents = read_corpus_table(spark, data_dir, "documents")
    trusted = read_corpus_table(spark, data_dir, "labels").where("quality = 1")
    return score_quality(documents, fit_log_ratios(documents, trusted))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict matches."""

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    spans_df = find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), build_span_model(spark)
    )
    return spans_df.withColumn(
        "base", F.filter("spans", lambda span: span.certain)
    ).select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}")
            for k in STRICT_PATTERNS
        ),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine."""
    text = F.coalesce("text", F.lit(""))
    df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(df, N_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", N_SHARDS + 1)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, build_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
