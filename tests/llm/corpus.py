"""Synthetic corpora and DataFrame helpers for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """
    _hash _key _lookup bucket candidates certain chance component_id copies count digest draw
    fingerprint home kept key length lines log_ratio n_links n_parts n_words node offset part piece
    position rank row score sequence_id shard size slot spans start target text_hash toxic trusted
    turns weight words dotted.name
""".split()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 3000) -> str:
    """Generate random alphabetic words, skewed toward the start of the vocabulary."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        str(n).translate(str.maketrans("0123456789", "bedofigumé")) for n in word_ids
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank, Unicode and long texts, null and extreme IDs, and duplicates."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 40)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f "),
        (-4, "one"),
        (
            -5,
            "\n É e\N{COMBINING ACUTE ACCENT} ΟΔΟΣ 😀x a\xa0b\x1c \x00 \x01 <|endoftext|>'s 1 ",
        ),
        (-6, "w" * 30_000),
        (2**63 - 1, generate_text(rng, 60_000)),
        (-(2**63), "again " * 70),
        (None, generate_text(rng, 30)),
        (-8, duplicate_text),
        (-8, duplicate_text),
    ]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame, adding a dummy column for each `CONFLICTING_COLUMNS` name not in `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).withColumns(extra_columns)


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
