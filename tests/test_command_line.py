"""End-to-end CLI tests on CSV files. All input lines, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
import json

import pandas as pd
import pytest

from tastelink.cli import main
from tastelink.plans import exports_sql
from tastelink.sources.csv_files import CsvOptions, read_lines, read_ratings
from tests.support import collect_as_dict, run_sql, session_settings


@pytest.fixture(scope="module")
def exports(sample_dir, tmp_path_factory):
    """Export each raw line table in the sample dataset to a directory of CSV files."""
    root = tmp_path_factory.mktemp("exports")
    for table in ("rating_lines", "request_lines", "pair_lines"):
        (root / table).mkdir()
        lines = (
            run_sql(f"FROM {table} ORDER BY line_id", sample_dir).to_pandas().fillna("")
        )
        for name, file_lines in lines.groupby("file_name"):
            (root / table / name).write_bytes("\n".join(file_lines.line).encode())
    return root


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr("tastelink.cli.session_builder", lambda _: spark.builder)

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def read_output_lines(output_dir):
    part_files = sorted(output_dir.glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def expected_lines(query, data_dir):
    rows = run_sql(f"FROM ({query}) ORDER BY 1, 2", data_dir).to_pandas().dropna()
    return [
        f"{a}, {b}, {float(f'{x:.12g}')}"
        for a, b, x, *_ in rows.itertuples(index=False)
    ]


def test_similar_items_overwrites_output_with_sorted_pairs(
    run, exports, sample_dir, tmp_path
):
    (tmp_path / "similar_pairs").mkdir()
    (tmp_path / "similar_pairs" / "part-left-over").write_text("1, 2, 0.5\n")
    (tmp_path / "notes.txt").write_text("not the job's")
    report = run("similar-items", exports / "rating_lines", tmp_path)

    expected = expected_lines(exports_sql.SIMILAR_ITEMS_JOB, sample_dir)
    assert read_output_lines(tmp_path / "similar_pairs") == expected
    assert report == json.loads((tmp_path / "report.json").read_text())
    assert report["n_pairs"] == len(expected) and report["seconds"] > 0
    assert (tmp_path / "notes.txt").exists()


def test_predict_writes_predictions_and_reports_accuracy(
    run, exports, sample_dir, tmp_path
):
    paths = exports / "rating_lines", exports / "request_lines", tmp_path
    report = run("predict", *paths, "--method", "user_cf")
    expected = expected_lines(exports_sql.USER_CF_JOB, sample_dir)
    assert read_output_lines(tmp_path / "predictions") == expected
    query = f"FROM ({exports_sql.CF_ACCURACY_JOB}) WHERE method = 'user_cf'"
    (metrics,) = run_sql(query, sample_dir).drop_columns("method").to_pylist()
    assert {name: report[name] for name in metrics} == pytest.approx(metrics)
    assert report["n_unpredicted"] == report["n_requests"] - len(expected)


def test_check_pairs_evaluates_against_headerless_list(
    run, exports, sample_dir, tmp_path
):
    report = run(
        "check-pairs", exports / "rating_lines", exports / "pair_lines", tmp_path
    )
    (metrics,) = run_sql(exports_sql.PAIR_PRECISION_RECALL_JOB, sample_dir).to_pylist()
    assert report.items() >= metrics.items()


def test_strict_mode_fails_after_quarantining(run, tmp_path, capsys):
    source = tmp_path / "ratings.csv"
    source.write_bytes(b"u,i,r,t\n1,2,3.5,99\nu,i,r,t\r\n1,abc,3.0\r\n")
    assert main(["load-ratings", str(source), str(tmp_path), "--strict"]) == 1
    assert "input line 4" in capsys.readouterr().err
    quarantine = pd.read_parquet(tmp_path / "quarantine" / "rating_lines")
    assert quarantine[["reason", "line"]].to_numpy().tolist() == [
        ["bad_item", "1,abc,3.0\r"]
    ]
    assert not (tmp_path / "loaded_ratings").exists()
    assert run("load-ratings", source, tmp_path)["n_ratings"] == 1


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    lines = [f"1,{number % 7},{number}" for number in range(1, 601)]
    (tmp_path / "a.csv").write_text("\n".join(lines[:20]))
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join(lines[20:100]).encode())
    )
    (tmp_path / "c.csv").write_text("\n".join(lines[100:]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_by_id = collect_as_dict(
            read_lines(spark, str(tmp_path)), "line_id", "line"
        )
        ratings = read_ratings(spark, str(tmp_path), CsvOptions(header=False))
    assert lines_by_id == dict(enumerate(lines, start=1))
    assert collect_as_dict(ratings, "item_id", "rating") == {
        number % 7: number for number in range(594, 601)
    }


def test_named_query_writes_result(run, sample_dir, tmp_path):
    report = run("query", "sample_test_requests", sample_dir, tmp_path, "--seed", 3)
    assert report["n_rows"] == len(pd.read_parquet(tmp_path / "result")) > 0
    assert (tmp_path / "test_requests").exists()


def test_missing_input_fails_with_error_message(run, tmp_path, capsys):
    assert main(["load-requests", str(tmp_path / "absent.csv"), str(tmp_path)]) == 1
    assert "absent.csv" in capsys.readouterr().err


def test_list_prints_available_queries(capsys):
    assert main(["list"]) == 0
    assert "more_like_this" in capsys.readouterr().out
