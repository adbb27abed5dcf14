"""Streaming output tables are unaffected by batch boundaries, failures and restarts."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tastelink.config import AlsSettings
from tastelink.operators.als import score_als
from tastelink.plans import live, live_sql
from tastelink.sources import versioned
from tastelink.sources.csv_files import text_lines
from tastelink.sources.tables import create_file_stream_reader, stream_table, table_path
from tastelink.sources.versioned import AppendTable
from tastelink.streaming.ratings import CurrentRatings, RatingFileLoader
from tastelink.streaming.views import Factors, ItemWeights, SimilarPairs, UserMeans
from tests import awkward_data
from tests.support import assert_same_table, collect_as_dict, run_sql, write_parquet

TABLES = awkward_data.generate_tables()


def write_backfill_file(data_dir, table, file_index, rows):
    """Simulate a backfill by writing a file whose mtime is a year before the previous file's."""
    path = f"{table_path(str(data_dir), table)}/{file_index}.parquet"
    write_parquet(path, table, rows)
    os.utime(path, (time.time() - file_index * 365 * 86_400,) * 2)


def fail_after_next_append(monkeypatch):
    """Inject one failure after a batch is appended to a table but before the stream commits it."""
    original_append = AppendTable.append

    def append_and_fail(table, batch_id, df):
        original_append(table, batch_id, df)
        if "_model/" not in table.folder:
            monkeypatch.setattr(AppendTable, "append", original_append)
            raise OSError("stopped on purpose")

    monkeypatch.setattr(AppendTable, "append", append_and_fail)


def test_incremental_views_stay_consistent_across_batches_and_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "BATCHES_PER_SNAPSHOT", 2)
    monkeypatch.setattr("tastelink.streaming.views.POPULAR_ITEM", 3)
    events = TABLES["rating_events"]
    output_dir = str(tmp_path / "out")
    means, pairs, weights = (
        view_cls(spark, output_dir)
        for view_cls in (UserMeans, SimilarPairs, ItemWeights)
    )
    factors = Factors(spark, output_dir, AlsSettings(iterations=1))
    job = CurrentRatings(spark, output_dir, [means, pairs, weights, factors])
    stream = stream_table(spark, str(tmp_path), "rating_events", files_per_batch=1)

    write_backfill_file(tmp_path, "rating_events", 0, events[:300])
    job.catch_up(stream)
    write_backfill_file(tmp_path, "rating_events", 1, events[300:-6])
    fail_after_next_append(monkeypatch)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(stream)
    write_backfill_file(tmp_path, "rating_events", 2, events[-6:] + events[:50])
    current_ratings = job.catch_up(stream)

    assert_same_table(
        current_ratings, run_sql(live_sql.STREAM_CURRENT_RATINGS, awkward_dir)
    )
    assert_same_table(
        means.table.read(), run_sql(live_sql.STREAM_USER_MEANS, awkward_dir)
    )
    assert_same_table(
        pairs.table.read(), run_sql(live_sql.STREAM_SIMILAR_ITEMS, awkward_dir)
    )
    assert_same_table(
        weights.table.read(), run_sql(live_sql.STREAM_ITEM_WEIGHTS, awkward_dir)
    )
    model = factors.model()
    for factors_df, key in ((model.users, "user_id"), (model.items, "item_id")):
        assert collect_as_dict(factors_df, key, "n_ratings") == collect_as_dict(
            current_ratings.groupBy(key).count(), key, "count"
        )
    fitted = score_als(model, current_ratings).toArrow().to_pandas()
    assert np.sqrt(
        np.mean((fitted.prediction - fitted.rating) ** 2)
    ) < fitted.rating.std(ddof=0)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_load_rating_files", "rating_lines"),
        ("stream_minhash_signatures", "rating_events"),
        ("stream_predict_requests", "rating_requests"),
        ("stream_error_monitor", "rating_events"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, name, table
):
    def run_stream():
        return getattr(live, name)(spark, str(tmp_path), str(tmp_path / "out"))

    write_backfill_file(tmp_path, "ratings", 0, TABLES["ratings"])
    write_backfill_file(tmp_path, table, 0, TABLES[table][:70])
    fail_after_next_append(monkeypatch)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_stream()
    write_backfill_file(tmp_path, table, 1, TABLES[table][70:])
    assert_same_table(
        run_stream(), run_sql(getattr(live_sql, name.upper()), awkward_dir)
    )


def test_csv_ingestion_numbers_lines_and_quarantines_invalid_rows(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("user,item,rating\n1,2,3\n\n1,2,4")
    (input_dir / "b.csv").write_text("5,6,1.5\r\n")
    job = RatingFileLoader(spark, str(tmp_path / "out"))
    rating_log = job.catch_up(
        text_lines(create_file_stream_reader(spark), str(input_dir))
    )
    assert collect_as_dict(rating_log, "rating", "line_id") == {3.0: 2, 4.0: 4, 1.5: 1}
    assert collect_as_dict(job.quarantine.read(), "line_id", "reason") == {
        1: "bad_user",
        3: "blank",
    }


def test_refresh_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    fail_after_next_append(monkeypatch)
    with pytest.raises(OSError, match="stopped on purpose"):
        live.similar_pairs_refresh(spark, awkward_dir, str(tmp_path))
    expected = run_sql(live_sql.SIMILAR_PAIRS_REFRESH, awkward_dir)
    for _ in range(2):
        assert_same_table(
            live.similar_pairs_refresh(spark, awkward_dir, str(tmp_path)), expected
        )
