"""DuckDB reference SQL for the final state of the tables maintained by the queries in `live`."""

from __future__ import annotations

from tastelink.config import NARROW_HASHES
from tastelink.plans.exports_sql import parsed
from tastelink.plans.inputs_sql import (
    CELLS,
    ERROR_BUCKETS,
    ITEM_CF,
    FULL_TRAIN,
    REQUESTS,
    RMSE,
    USABLE,
    answers,
    overlaps,
    signatures,
    weights,
)

_USABLE_EVENTS = """
    SELECT user_id, item_id, rating, rated_at, event_id, withdrawn FROM rating_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND (withdrawn OR isfinite(rating))"""


def _current_ratings_sql(versions_sql: str) -> str:
    return f"""
in_force AS (
    SELECT user_id, item_id, rating, rated_at, event_id FROM ({versions_sql})
    QUALIFY NOT withdrawn AND row_number() OVER (
        PARTITION BY user_id, item_id
        ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST) = 1
)"""


_FROM_FEED = _current_ratings_sql(_USABLE_EVENTS)
_MERGED = _current_ratings_sql(
    f"{_USABLE_EVENTS} UNION ALL SELECT user_id, item_id, rating, rated_at, NULL, false FROM cells"
)

MERGE_RATING_EVENTS = f"""
WITH {CELLS}, {_MERGED} SELECT user_id, item_id, rating, event_id FROM in_force"""

SIMILAR_PAIRS_REFRESH = f"""
WITH {CELLS}, {_MERGED},
earlier AS (WITH {overlaps("cells")} SELECT * FROM similar_pairs),
later AS (WITH {overlaps("in_force")} SELECT * FROM similar_pairs)
SELECT item_a, item_b,
       CASE WHEN e.jaccard IS NULL THEN 'added'
            WHEN l.jaccard IS NULL THEN 'removed' ELSE 'rescored' END AS change,
       e.jaccard AS jaccard_before, l.jaccard AS jaccard_after
FROM earlier e FULL JOIN later l USING (item_a, item_b)
WHERE e.jaccard IS DISTINCT FROM l.jaccard"""

STREAM_LOAD_RATING_FILES = f"""
WITH {parsed("rating_lines")}
SELECT line_id, file_name, user_id, item_id, rating FROM parsed_rating_lines WHERE {USABLE}"""

STREAM_CURRENT_RATINGS = f"WITH {_FROM_FEED} SELECT * FROM in_force"

STREAM_MINHASH_SIGNATURES = f"""
WITH given AS (
    SELECT * FROM rating_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND NOT withdrawn
), {signatures("given", NARROW_HASHES)}
SELECT item_id, signature FROM signatures"""

STREAM_USER_MEANS = f"""
WITH {_FROM_FEED}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM in_force GROUP BY user_id"""

STREAM_SIMILAR_ITEMS = f"""
WITH {_FROM_FEED}, {overlaps("in_force")}
SELECT item_a, item_b, n_shared, jaccard FROM similar_pairs"""

STREAM_ITEM_WEIGHTS = f"""
WITH {_FROM_FEED}, {weights("item", "in_force")}
SELECT id AS item_a, neighbor_id AS item_b, n_shared, pearson AS weight
FROM item_weights WHERE id < neighbor_id"""

STREAM_PREDICT_REQUESTS = f"""
WITH {FULL_TRAIN}, {REQUESTS}, {weights("item")},
rated_neighbors AS (
    SELECT t.user_id, l.id AS item_id, weight, rating
    FROM item_lists l JOIN train t ON t.item_id = l.neighbor_id
), {answers("predicted", "SELECT * FROM rated_neighbors")}
SELECT user_id, item_id, prediction, n_neighbors FROM predicted"""

STREAM_ERROR_MONITOR = f"""
WITH {FULL_TRAIN},
given AS (
    SELECT DISTINCT event_id, user_id, item_id, rating, (rated_at AT TIME ZONE 'UTC')::DATE AS day
    FROM rating_events WHERE {USABLE} AND NOT withdrawn AND rated_at IS NOT NULL
),
requests AS (SELECT DISTINCT user_id, item_id FROM given), {ITEM_CF},
errors AS (
    SELECT day, abs(prediction - rating) AS error FROM given JOIN item_cf USING (user_id, item_id)
)
SELECT day, count(*) AS n_events, count(error) AS n_scored, {ERROR_BUCKETS}, {RMSE}
FROM errors GROUP BY day"""
