"""DuckDB reference SQL for the queries in `neighbors`."""

from __future__ import annotations

from tastelink.config import WIDE_HASHES
from tastelink.plans.inputs_sql import (
    ITEM_CF,
    LISTED,
    FULL_TRAIN,
    SPLIT,
    USER_CF,
    answers,
    overlaps,
    signatures,
    weights,
)

_SELECT_PREDICTIONS = "SELECT user_id, item_id, prediction, n_neighbors"


def _similarity(kind: str) -> str:
    return f"""
WITH {FULL_TRAIN}, {weights(kind)}
SELECT x.id AS {kind}_a, y.id AS {kind}_b, x.n_shared, x.pearson,
       x.directed AS weight_ab, y.directed AS weight_ba
FROM {kind}_weights x JOIN {kind}_weights y ON x.id = y.neighbor_id AND y.id = x.neighbor_id
WHERE x.id < y.id"""


def _offsets(iteration: int) -> str:
    return f"""
items_{iteration} AS (
    SELECT item_id, avg(rating - mu - coalesce(user_offset, 0)) / 1.1 AS item_offset
    FROM centered LEFT JOIN users_{iteration - 1} USING (user_id) GROUP BY item_id
),
users_{iteration} AS (
    SELECT user_id, avg(rating - mu - item_offset) / 1.1 AS user_offset
    FROM centered JOIN items_{iteration} USING (item_id) GROUP BY user_id
)"""


BIASES = f"""
centered AS (SELECT *, avg(rating) OVER () AS mu FROM train),
users_0 AS (SELECT user_id, 0 AS user_offset FROM means),
{", ".join(_offsets(iteration) for iteration in range(1, 8))},
biases AS (
    SELECT user_id, item_id, (SELECT avg(rating) FROM train)
           + coalesce(user_offset, 0) + coalesce(item_offset, 0) AS prediction
    FROM requests LEFT JOIN users_7 USING (user_id) LEFT JOIN items_7 USING (item_id)
)"""

SIMILAR_NEIGHBORS = f"""
{ITEM_CF}, {overlaps("train")},
overlapping AS (SELECT * FROM ranked JOIN overlap ON item_a = item_id AND item_b = neighbor_id)"""

_TOP_UNRATED = """
recommended AS (
    SELECT user_id, row_number() OVER (
               PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id DESC)::INT AS rank,
           item_id, score, n_sources
    FROM candidates ANTI JOIN train USING (user_id, item_id) QUALIFY rank <= 10
)"""

ITEM_RECOMMENDATIONS = f"""
{weights("item")},
candidates AS (
    SELECT user_id, neighbor_id AS item_id, sum(weight * rating) / sum(weight) AS score,
           count(*) AS n_sources
    FROM train t JOIN item_lists l ON l.id = t.item_id GROUP BY user_id, neighbor_id
), {_TOP_UNRATED}"""

POPULAR_RECOMMENDATIONS = """
chart AS (SELECT item_id, count(*) AS n_ratings FROM train GROUP BY item_id),
everybody AS (SELECT user_id FROM ratings UNION SELECT user_id FROM rating_requests),
popular AS (
    SELECT user_id, row_number() OVER (
               PARTITION BY user_id ORDER BY n_ratings DESC, item_id DESC)::INT AS rank,
           item_id, n_ratings
    FROM (SELECT * FROM everybody, chart WHERE user_id IS NOT NULL)
    ANTI JOIN train USING (user_id, item_id) QUALIFY rank <= 10
)"""

USER_SIMILARITY = _similarity("user")

ITEM_SIMILARITY = _similarity("item")

LISTED_PAIR_CORRELATIONS = f"""
WITH {LISTED} SELECT * FROM ({ITEM_SIMILARITY}) SEMI JOIN listed USING (item_a, item_b)"""

USER_TOP_NEIGHBORS = f"""
WITH {FULL_TRAIN}, {weights("user")} SELECT * RENAME (id AS user_id) FROM user_lists"""

ITEM_TOP_NEIGHBORS = f"""
WITH {FULL_TRAIN}, {weights("item")} SELECT * RENAME (id AS item_id) FROM item_lists"""

PREDICT_USER_CF = f"WITH {SPLIT}, {USER_CF} {_SELECT_PREDICTIONS} FROM user_cf"

PREDICT_ITEM_CF = f"WITH {SPLIT}, {ITEM_CF} {_SELECT_PREDICTIONS} FROM item_cf"

PREDICT_ITEM_CF_SIMILAR = f"""
WITH {SPLIT}, {SIMILAR_NEIGHBORS},
{answers("predicted", "SELECT * FROM overlapping WHERE jaccard >= 0.5")}
{_SELECT_PREDICTIONS} FROM predicted"""

PREDICT_ITEM_CF_LSH = f"""
WITH {SPLIT}, {SIMILAR_NEIGHBORS}, {signatures("train", WIDE_HASHES)},
banded AS (SELECT * FROM overlapping SEMI JOIN agreements USING (item_a, item_b)),
{answers("predicted", "SELECT * FROM banded WHERE jaccard >= 0.5")}
{_SELECT_PREDICTIONS} FROM predicted"""

EXPLAIN_ITEM_PREDICTIONS = f"""
WITH {SPLIT}, {ITEM_CF}
SELECT *, weight / sum(weight) OVER (PARTITION BY user_id, item_id) AS share
FROM ranked WHERE rank <= 10"""

BIAS_BASELINE = f"WITH {SPLIT}, {BIASES} SELECT * FROM biases"

RECOMMEND_ITEM_CF = (
    f"WITH {FULL_TRAIN}, {ITEM_RECOMMENDATIONS} SELECT * FROM recommended"
)

RECOMMEND_USER_CF = f"""
WITH {FULL_TRAIN}, {weights("user")},
candidates AS (
    SELECT l.id AS user_id, t.item_id, count(*) AS n_sources,
           own.mean + sum(weight * (t.rating - other.mean)) / sum(weight) AS score
    FROM user_lists l
    JOIN train t ON t.user_id = l.neighbor_id
    JOIN means own ON own.user_id = l.id
    JOIN means other ON other.user_id = l.neighbor_id
    GROUP BY l.id, t.item_id, own.mean
), {_TOP_UNRATED}
SELECT * FROM recommended"""

RECOMMEND_POPULAR = (
    f"WITH {FULL_TRAIN}, {POPULAR_RECOMMENDATIONS} SELECT * FROM popular"
)
