"""DuckDB reference SQL for the queries in `quality`."""

from __future__ import annotations

from tastelink.plans.inputs_sql import (
    CELLS,
    ERROR_BUCKETS,
    HELD_OUT,
    ITEM_CF,
    RMSE,
    SPLIT,
    USER_CF,
    answers,
    errors,
)
from tastelink.plans.neighbors_sql import (
    BIASES,
    ITEM_RECOMMENDATIONS,
    POPULAR_RECOMMENDATIONS,
    SIMILAR_NEIGHBORS,
)

_FALLBACK_COUNTS = (
    "count(error) AS n_scored, count(error) FILTER (is_fallback) AS n_fallback"
)


def _size_trial_sql(k: int) -> str:
    return f"""(
WITH {answers("trial", f"SELECT * FROM ranked WHERE rank <= {k}")}, {errors("trial")}
SELECT {k} AS k, count(*) AS n_scored, avg(n_neighbors) AS mean_neighbors, {RMSE}
FROM errors WHERE error IS NOT NULL)"""


def _threshold_trial_sql(percent: int) -> str:
    is_similar = f"100 * n_shared >= {percent} * (n_a + n_b - n_shared)"
    return f"""(
WITH {answers("trial", f"SELECT * FROM overlapping WHERE {is_similar}")}, {errors("trial")}
SELECT {percent} AS threshold_pct,
       (SELECT count(*) FROM overlap WHERE item_a < item_b AND {is_similar}) AS n_pairs,
       {_FALLBACK_COUNTS}, {RMSE}
FROM errors)"""


def _fold_trial_sql(fold: int) -> str:
    return f"""(
WITH requests AS (
    SELECT user_id, item_id FROM cells WHERE ((user_id::HUGEINT + item_id) % 5 + 5) % 5 = {fold}
), {HELD_OUT}, {ITEM_CF}, {errors("item_cf")}
SELECT {fold} AS fold, count(*) AS n_test, {_FALLBACK_COUNTS}, {RMSE} FROM errors)"""


REQUEST_COVERAGE = f"""
WITH {SPLIT},
statuses(status, knows_user, knows_item) AS (VALUES
    ('warm', true, true), ('new_item', true, false),
    ('new_user', false, true), ('new_both', false, false)
),
checked AS (
    SELECT user_id, rating, user_id IN (SELECT user_id FROM train) AS knows_user,
           item_id IN (SELECT item_id FROM train) AS knows_item
    FROM requests LEFT JOIN cells USING (user_id, item_id)
)
SELECT status, count(user_id) AS n_requests, count(rating) AS n_with_actual,
       count(user_id) / nullif((SELECT count(*) FROM requests), 0) AS share
FROM statuses LEFT JOIN checked USING (knows_user, knows_item) GROUP BY status"""

BASELINE_ACCURACY = f"""
WITH {SPLIT},
global_mean AS (SELECT *, (SELECT avg(rating) FROM train) AS prediction FROM requests),
user_mean AS (
    SELECT *, (SELECT avg(rating) FROM train t WHERE t.user_id = r.user_id) FROM requests r
),
item_mean AS (
    SELECT *, (SELECT avg(rating) FROM train t WHERE t.item_id = r.item_id) FROM requests r
), {errors("global_mean", "user_mean", "item_mean")}
SELECT method, count(user_id) AS n_requests, count(error) AS n_scored, {ERROR_BUCKETS}, {RMSE}
FROM methods LEFT JOIN errors USING (method) GROUP BY method"""

ACCURACY_BY_USER_ACTIVITY = f"""
WITH {SPLIT}, {USER_CF}, {ITEM_CF}, {errors("user_cf", "item_cf")}
SELECT method, pow(2, floor(log2(n)))::BIGINT AS tier, {_FALLBACK_COUNTS}, {RMSE}
FROM errors JOIN means USING (user_id) WHERE error IS NOT NULL GROUP BY method, tier"""

NEIGHBORHOOD_SIZE_SWEEP = f"""
WITH {SPLIT}, {ITEM_CF} {" UNION ALL ".join(map(_size_trial_sql, (1, 2, 5, 10, 20, 50)))}"""

JACCARD_THRESHOLD_SWEEP = f"""
WITH {SPLIT}, {SIMILAR_NEIGHBORS}
{" UNION ALL ".join(map(_threshold_trial_sql, (30, 40, 50, 60, 70)))}"""

CROSS_VALIDATE_ITEM_CF = (
    f"""WITH {CELLS} {" UNION ALL ".join(map(_fold_trial_sql, range(5)))}"""
)

LATEST_RATING_BACKTEST = f"""
WITH {CELLS},
requests AS (
    SELECT user_id, item_id FROM cells
    QUALIFY count(*) OVER (PARTITION BY user_id) > 1 AND row_number() OVER (
        PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, item_id DESC) = 1
), {HELD_OUT}, {ITEM_CF}, {errors("item_cf")}
SELECT user_id, item_id, actual, prediction, n_neighbors FROM errors"""

ITEM_CF_ERRORS = f"""
WITH {SPLIT}, {ITEM_CF}, {errors("item_cf")} SELECT error FROM errors WHERE error IS NOT NULL"""

ERROR_HISTOGRAM = f"""
WITH buckets(bucket, label) AS (
    VALUES (0, '[0, 1)'), (1, '[1, 2)'), (2, '[2, 3)'), (3, '[3, 4)'), (4, '[4, inf)')
)
SELECT bucket, label, count(error) AS n
FROM buckets LEFT JOIN ({ITEM_CF_ERRORS}) ON bucket = least(floor(round(error, 9)), 4)
GROUP BY ALL"""

RANKING_QUALITY = f"""
WITH {SPLIT}, {ITEM_RECOMMENDATIONS}, {POPULAR_RECOMMENDATIONS},
methods(method) AS (VALUES ('item_cf'), ('popular')),
lists AS (
    SELECT 'item_cf' AS method, user_id, item_id, rank FROM recommended
    UNION ALL SELECT 'popular', user_id, item_id, rank FROM popular
),
relevant AS (
    SELECT method, user_id, item_id FROM methods, cells JOIN requests USING (user_id, item_id)
    WHERE user_id IN (SELECT user_id FROM train)
),
per_user AS (
    SELECT method, user_id, count(rank) AS hits, count(*) AS n_relevant,
           coalesce(sum(1 / log2(rank + 1)), 0) AS gain,
           list_sum([1 / log2(k + 1) FOR k IN generate_series(1, least(10, count(*)))]) AS best_gain
    FROM relevant LEFT JOIN lists USING (method, user_id, item_id) GROUP BY method, user_id
)
SELECT method, count(user_id) AS n_users, avg(hits / 10) AS "precision",
       avg(hits / n_relevant) AS recall, avg(gain / best_gain) AS ndcg
FROM methods LEFT JOIN per_user USING (method) GROUP BY method"""

BLEND_EXAMPLES = f"""
WITH {SPLIT}, {USER_CF}, {ITEM_CF}, {BIASES}
SELECT u.prediction AS by_user, i.prediction AS by_item, b.prediction AS by_bias, c.rating
FROM cells c
JOIN user_cf u USING (user_id, item_id)
JOIN item_cf i USING (user_id, item_id)
JOIN biases b USING (user_id, item_id)
WHERE by_user + by_item + by_bias IS NOT NULL"""
