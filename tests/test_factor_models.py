"""Tests for factor models against the training objective, holdout data and brute-force search."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tastelink.config import AlsSettings
from tastelink.operators import als
from tastelink.operators.als import FactorModel
from tastelink.operators.recommend import recommend_popular
from tastelink.sources import versioned
from tests.support import make_df, run_sql

PAIR = ["user_id", "item_id"]
EXCLUSION_SCHEMA = "query_id long, target_id long"


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def expected(sample_dir):
    return lambda query: run_sql(query, sample_dir).to_pandas()


def extract_factors(table, kind):
    rows = table[table.kind == kind]
    return pd.DataFrame(np.stack(rows.factors.to_numpy()), index=rows.id)


@pytest.fixture
def saved(spark, output):
    def load_factors(name):
        table = (
            FactorModel.load(spark, str(output / name)).table().toArrow().to_pandas()
        )
        return extract_factors(table, "user"), extract_factors(table, "item")

    return load_factors


def residuals(users, items, ratings):
    products = (
        users.loc[ratings.user_id].to_numpy() * items.loc[ratings.item_id].to_numpy()
    )
    return products.sum(axis=1) - ratings.rating.to_numpy()


def rms(values):
    return np.sqrt(np.mean(np.square(values)))


def assert_users_are_optimal(users, items, ratings):
    for user, user_ratings in ratings.groupby("user_id"):
        factors = items.loc[user_ratings.item_id].to_numpy()
        penalty = 0.1 * len(user_ratings) * np.eye(10)
        solution = np.linalg.solve(
            factors.T @ factors + penalty, factors.T @ user_ratings.rating
        )
        np.testing.assert_allclose(users.loc[user], solution, atol=1e-4)


def assert_fits(table, ratings):
    for kind in ("user", "item"):
        counts = table[table.kind == kind][["id", "n_ratings"]].itertuples(index=False)
        assert sorted(counts) == sorted(ratings[f"{kind}_id"].value_counts().items())
    users = extract_factors(table, "user")
    items = extract_factors(table, "item")
    assert_users_are_optimal(users, items, ratings)
    assert rms(residuals(users, items, ratings)) < ratings.rating.std(ddof=0)


def assert_top_ten(rankings, scores):
    """Check top-10 rows (owner, rank, choice, score) against `scores`; -inf marks exclusions."""
    rankings = rankings.set_axis(
        ["owner", "position", "choice", "score"], axis=1
    ).sort_values("position")
    assert set(rankings.owner) == set(scores.index)
    n_in_top_ten = 0
    for owner, ranking in rankings.groupby("owner"):
        assert list(ranking.position) == list(range(1, 11))
        assert ranking.choice.is_unique and ranking.score.is_monotonic_decreasing
        np.testing.assert_allclose(
            ranking.score, scores.loc[owner, ranking.choice], atol=1e-9
        )
        n_in_top_ten += (
            ranking.score >= scores.loc[owner].nlargest(10).min() - 1e-9
        ).sum()
    assert n_in_top_ten == len(rankings)


def test_interrupted_write_leaves_saved_model_unchanged(spark, tmp_path, monkeypatch):
    rows = [("user", 1, 1, [1.0]), ("item", 2, 1, [2.0])]
    model = FactorModel.from_table(
        make_df(spark, rows, als.FACTOR_SCHEMA), AlsSettings(rank=1)
    )
    model.save(str(tmp_path))
    monkeypatch.setattr(versioned, "mark_finished", lambda *_: None)
    als.append_users_to_saved_model(model.users, str(tmp_path))
    FactorModel(model.users, model.items.limit(0), AlsSettings()).save(str(tmp_path))
    loaded = FactorModel.load(spark, str(tmp_path))
    assert (loaded.table().collect(), loaded.settings) == (rows, model.settings)
