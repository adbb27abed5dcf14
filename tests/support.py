"""Test helpers for building small tables, running reference SQL and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from operator import itemgetter
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tastelink.functions import tiles
from tastelink.operators import (
    blockbusters,
    jaccard,
    minhash,
    overlap,
    products,
    recommend,
    skew,
)
from tastelink.sources.tables import SCHEMAS, table_path

PAIR_SCHEMA = "user_id long, item_id long"
CELL_SCHEMA = f"{PAIR_SCHEMA}, rating double"
ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "array<long>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    columns = dict(column.split() for column in schema.split(","))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist(records, arrow_schema)


def write_parquet(path: Path | str, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a Parquet file using the schema of the named input table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(rows, SCHEMAS[table_name]), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_parquet(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it needs no Python workers."""
    return spark.createDataFrame(_arrow_table(rows, schema))


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(query))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    scalars = [field for field in expected.schema if not pa.types.is_nested(field.type)]
    assert [actual.schema.field(f.name).type.id for f in scalars] == [
        f.type.id for f in scalars
    ]
    order = [
        (field.name, "ascending")
        for field in scalars
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for field in expected.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
            actual_col = actual_col.is_null()
            expected_col = expected_col.is_null()
        assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def collect_as_dict(
    table: DataFrame | pa.Table, key_cols: str, value_col: str
) -> dict[Any, Any]:
    """Collect `value_col` into a dict keyed by the space-separated `key_cols` (must be unique)."""
    records = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    get_key = itemgetter(*key_cols.split())
    values = {get_key(record): record[value_col] for record in records}
    assert len(values) == len(records), f"{key_cols} is not unique"
    return values


def round_values(
    values: Mapping[Any, float | None], digits: int = 6
) -> dict[Any, float | None]:
    """Round the values of a mapping for comparison with hand-calculated results."""
    return {key: value and round(value, digits) for key, value in values.items()}


def run_all(task: Callable[[str], Any], names: Iterable[str]) -> dict[str, Future]:
    """Run `task` to completion for each name, using threads since small Spark jobs mostly wait."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(task, name) for name in names}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def lower_size_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower size thresholds so a few dozen rows exercise the skew and large-input code paths."""
    limits = [
        (skew, "TILE_SIDE", 4),
        (overlap, "MEMBERS_PER_PAGE", 3),
        (jaccard, "LARGEST_SORTED_SET", 12),
        (minhash, "LARGEST_PAIRED_BUCKET", 3),
        (blockbusters, "PAIRS_PER_CELL", 1),
        (products, "HOT_MEMBER", 10),
        (products, "ENTRIES_PER_PAGE", 5),
        (products, "HEAVY_OWNER", 150),
        (products, "MEETINGS_PER_TILE", 1500),
        (products, "MANY_TILES", 2),
        (products, "MEETINGS_PER_ROW", 2),
        (products, "FEW_MEETINGS", 30),
        (tiles, "MEETINGS_PER_CHUNK", 200),
        (recommend, "CHART_LENGTH", 15),
        (recommend, "LONG_HISTORY", 20),
        (recommend, "POSITIONS_PER_BLOCK", 7),
    ]
    for module, name, value in limits:
        monkeypatch.setattr(module, name, value)
