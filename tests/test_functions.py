"""Tests for column expressions and settings, using plain Python as the reference."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastelink.config import NARROW_HASHES, WIDE_HASHES, AlsSettings, Settings
from tastelink.functions.hashing import Banding
from tastelink.functions.similarity import jaccard
from tastelink.functions.text import format_score, parse_id, parse_rating, split_fields
from tastelink.functions.tiles import top_k_per_group
from tastelink.functions.vectors import unit_vector
from tests.awkward_data import HIGHEST, LOWEST
from tests.support import make_df


def evaluate(spark, column_fn, dtype, values):
    df = make_df(spark, [(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def assert_maps(spark, column_fn, dtype, cases):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, dtype, cases), strict=True)) == cases
    )


@pytest.mark.parametrize("family", [NARROW_HASHES, WIDE_HASHES])
def test_affine_hashes_never_overflow_or_go_negative(spark, family):
    users = [LOWEST, -1, 0, 1, 2**31, HIGHEST]
    expected = [
        [(a * (user - 1) + b) % family.modulus for a, b in family.coefficients]
        for user in users
    ]
    assert (
        evaluate(spark, lambda x: F.array(*family.hashes(x)), "long", users) == expected
    )


def test_wide_hash_coefficients_stay_compatible_with_stored_signatures():
    assert WIDE_HASHES.coefficients[0] == (1373158607, 239081663)
    assert WIDE_HASHES.coefficients[-1] == (427000597, 1537640408)


def test_jaccard_of_arrays(spark):
    sets = [[1, 2], [1], [3], []]
    similarities = evaluate(
        spark, lambda x: jaccard(x, F.lit(sets[0])), "array<long>", sets
    )
    assert similarities == [1, 0.5, 0, 0]
    assert evaluate(spark, lambda x: jaccard(x, x), "array<long>", [[]]) == [None]


def test_unit_vector_preserves_zero_vector(spark):
    normalized = evaluate(
        spark, lambda _: unit_vector("x", 2), "array<double>", [[3, 4], [0, 0]]
    )
    assert normalized == [[0.6, 0.8], [0, 0]]


def test_split_fields_strips_whitespace_then_one_pair_of_quotes(spark):
    cases = {
        None: [""],
        ' 1\t,"2"\r': ["1", "2"],
        '" 1 ",""2"",",""': [" 1 ", '"2"', '"', ""],
        "1,,": ["1", "", ""],
    }
    assert_maps(spark, split_fields, "string", cases)


def test_parse_id(spark):
    valid = {"007": 7, "+7": 7, str(LOWEST): LOWEST, "0" * 30 + "1": 1}
    invalid = ["", "+", " 7", "7\n", "7.0", "1e3", "７", str(HIGHEST + 1), None]
    assert_maps(spark, parse_id, "string", valid | dict.fromkeys(invalid))


def test_parse_rating(spark):
    valid = {"4": 4.0, "2.50e+00": 2.5, ".5": 0.5, "5.": 5.0, "-1E1": -10.0}
    invalid = ["", ".", "NaN", "Infinity", "1e999", "3d", "0x1p1", "1e", None]
    assert_maps(spark, parse_rating, "string", valid | dict.fromkeys(invalid))


def test_format_score(spark):
    cases = {
        1.0: "1.0",
        0.0: "0.0",
        100.0: "100.0",
        -2 / 3: "-0.666666666667",
        4097 / 8192: "0.500122070312",
        4099 / 8192: "0.500366210938",
        9.9999999999999: "10.0",
        2.5e-7: "2.5e-07",
        1e20: "1e+20",
        None: None,
    }
    assert_maps(spark, format_score, "double", cases)


def test_format_score_keeps_twelve_significant_digits(spark):
    rng = random.Random(1)
    scores = [rng.uniform(-9, 9) * 10 ** rng.randrange(-8, 6) for _ in range(500)]
    assert evaluate(spark, format_score, "double", scores) == [
        f"{x:.12g}" for x in scores
    ]


def test_top_k_per_group_prefers_later_rows_on_ties_and_skips_nan():
    columns = {
        "group": np.array([0, 0, 0, 0, 3, 3]),
        "x": np.array([9, 1, 1, 0, np.nan, 2]),
    }
    assert sorted(top_k_per_group(lambda sums: sums["x"], 2)(columns)) == [0, 2, 5]
    assert sorted(top_k_per_group(lambda sums: sums["x"], 9)(columns)) == [
        0,
        1,
        2,
        3,
        5,
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Settings(threshold=0),
        lambda: Settings(centering="other"),
        lambda: Settings(min_overlap=1),
        lambda: Settings(k=0),
        lambda: Banding(NARROW_HASHES, bands=8, rows=2),
        lambda: AlsSettings(reg=0),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
