"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. Every stage except the last preserves the input columns. See each
operator for its handling of null or empty text, null ids, duplicate rows and extra columns. Empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelink.llm import queries
from tastelink.llm.batches import prepare_for_texts
from tastelink.llm.mixing import mix_sources
from tastelink.llm.packing import pack_documents
from tastelink.llm.pii import redact
from tastelink.llm.simhash import drop_near_duplicates
from tastelink.llm.toxicity import drop_toxic
from tastelink.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a lexicon trained on `sf_dir` labels. Keep null and empty text."""
    return drop_toxic(docs, queries.build_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per SimHash group. Texts with no words form one group."""
    prepare_for_texts(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII in every row and recompute `n_chars` if present (null for null text)."""
    redacted = redact(docs, queries.build_span_model(spark))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight. Duplicated rows keep their `doc_id`."""
    prepare_for_texts(spark)
    return mix_sources(docs, **queries.MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, duplicates included, with sequence position and tokens."""
    prepare_for_texts(spark)
    packed = pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))
    return packed.select(*queries.PLACEMENT, "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
