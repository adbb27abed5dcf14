"""DuckDB reference SQL for the queries in `exports`."""

from __future__ import annotations

from tastelink.config import NARROW_HASHES
from tastelink.plans.inputs_sql import (
    ERROR_BUCKETS,
    HELD_OUT,
    RMSE,
    answers,
    errors,
    overlaps,
    signatures,
    weights,
)


def parsed(table: str) -> str:
    """Build the CTEs `parsed_<table>` (typed CSV fields) and `body_<table>` (headers removed)."""
    return rf"""
fields_{table} AS (
    SELECT line_id, file_name, list_transform(
        string_split(coalesce(line, ''), ','),
        lambda f: regexp_replace(trim(f, ' ' || chr(9) || chr(13)), '(?s)^"(.*)"$', '\1')) AS f
    FROM {table}
),
parsed_{table} AS (
    SELECT *,
        if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
        if(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS item_id,
        if(regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(try_cast(f[3] AS DOUBLE)), try_cast(f[3] AS DOUBLE), NULL) AS rating
    FROM fields_{table}
),
body_{table} AS (
    SELECT * FROM parsed_{table} WHERE f <> (SELECT arg_min(f, line_id) FROM fields_{table})
)"""


_CELLS = f"""
{parsed("rating_lines")},
cells AS (
    SELECT user_id, item_id, arg_max(rating, line_id) AS rating FROM body_rating_lines
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
)"""

_REQUESTS = f"""
{parsed("request_lines")},
requests AS (
    SELECT user_id, item_id, count(*) AS n_lines FROM body_request_lines
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
)"""

_SPLIT = f"{_CELLS}, {_REQUESTS}, {HELD_OUT}"


def _lsh_pairs_sql(source: str) -> str:
    return f"""
{overlaps(source)}, {signatures(source, NARROW_HASHES)},
banded AS (
    SELECT item_a, item_b, jaccard FROM links JOIN agreements USING (item_a, item_b)
    WHERE first_band <= 4
)"""


_MAGNITUDE = "if(abs(sum(weight * rating)) >= 1e-12, abs(sum(weight * rating)) / sum(abs(weight)), NULL)"

_USER_CF = f"""
{weights("user")},
raters AS (
    SELECT r.user_id, r.item_id, directed AS weight, t.rating - m.mean AS deviation
    FROM requests r
    JOIN train t ON t.item_id = r.item_id
    JOIN user_weights w ON w.id = r.user_id AND w.neighbor_id = t.user_id
    JOIN means m ON m.user_id = t.user_id
),
{answers("user_cf", "SELECT * FROM raters", "mean + sum(weight * deviation) / sum(abs(weight))")}"""

_ITEM_CF = f"""
{weights("item")}, {_lsh_pairs_sql("train")},
own_items AS (
    SELECT r.user_id, r.item_id, t.item_id AS neighbor_id, t.rating, directed AS weight
    FROM requests r
    JOIN train t ON t.user_id = r.user_id
    LEFT JOIN item_weights w ON w.id = r.item_id AND w.neighbor_id = t.item_id
),
paired_items AS (
    SELECT o.* FROM own_items o JOIN banded ON item_a = item_id AND item_b = neighbor_id
),
best_items AS (
    SELECT * FROM own_items
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id
        ORDER BY coalesce(round(weight, 12), 1) DESC, if(weight IS NULL, item_id, neighbor_id) DESC
    ) <= 10
),
{answers("item_cf_lsh", "SELECT * FROM paired_items", _MAGNITUDE)},
{answers("item_cf_top_k", "SELECT * FROM best_items", _MAGNITUDE)}"""

_SELECT_PREDICTIONS = "SELECT user_id, item_id, prediction, is_fallback"
_ERRORS = f"""{_SPLIT}, {_USER_CF}, {_ITEM_CF},
{errors("user_cf", "item_cf_lsh", "item_cf_top_k")}"""

LOAD_RATINGS = f"WITH {_CELLS} SELECT * FROM cells"

LOAD_REQUESTS = f"WITH {_REQUESTS} SELECT * FROM requests"

REJECTED_LINES = f"""
WITH {parsed("rating_lines")}, {parsed("request_lines")}
SELECT source, line_id, file_name,
       CASE WHEN f = [''] THEN 'blank'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN item_id IS NULL THEN 'bad_item'
            WHEN rating IS NULL AND source = 'rating_lines' THEN 'bad_rating' END AS reason
FROM (
    SELECT 'rating_lines' AS source, * FROM body_rating_lines
    UNION ALL SELECT 'request_lines', * FROM body_request_lines
)
WHERE reason IS NOT NULL"""

SIMILAR_ITEMS_JOB = f"WITH {_CELLS}, {_lsh_pairs_sql('cells')} SELECT * FROM banded WHERE item_a < item_b"

PAIR_PRECISION_RECALL_JOB = f"""
WITH {parsed("pair_lines")},
listed AS (
    SELECT DISTINCT user_id AS item_a, item_id AS item_b, true AS is_listed FROM parsed_pair_lines
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT count(jaccard) FILTER (is_listed) AS tp,
       count(*) FILTER (is_listed IS NULL) AS fp,
       count(*) FILTER (jaccard IS NULL) AS fn,
       tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(tp + fn, 0) AS recall
FROM ({SIMILAR_ITEMS_JOB}) FULL JOIN listed USING (item_a, item_b)"""

USER_CF_JOB = f"WITH {_SPLIT}, {_USER_CF} {_SELECT_PREDICTIONS} FROM user_cf"

ITEM_CF_LSH_JOB = f"WITH {_SPLIT}, {_ITEM_CF} {_SELECT_PREDICTIONS} FROM item_cf_lsh"

ITEM_CF_TOP_K_JOB = (
    f"WITH {_SPLIT}, {_ITEM_CF} {_SELECT_PREDICTIONS} FROM item_cf_top_k"
)

CF_ACCURACY_JOB = f"""
WITH {_ERRORS}
SELECT method, count(user_id) AS n_requests, count(error) AS n_scored,
       count(error) FILTER (is_fallback) AS n_fallback, {ERROR_BUCKETS}, {RMSE}
FROM methods LEFT JOIN errors USING (method) GROUP BY method"""

NEIGHBOR_ACCURACY_ON_WARM_REQUESTS = f"""
WITH {_ERRORS},
warm AS (SELECT * FROM errors WHERE item_id IN (SELECT item_id FROM train))
SELECT method, count(error) AS n_scored, {ERROR_BUCKETS}, {RMSE}, avg(error) AS mae
FROM methods LEFT JOIN warm USING (method) GROUP BY method"""

CF_WORKLOAD_JOB = f"""
WITH {_SPLIT}, {_lsh_pairs_sql("train")},
loads AS (
    SELECT (SELECT count(*) FROM train t WHERE t.item_id = r.item_id) AS n_raters,
           (SELECT count(*) FROM train t WHERE t.user_id = r.user_id) AS n_rated,
           (SELECT count(*) FROM banded WHERE item_a = r.item_id) AS n_similar
    FROM requests r
),
counted AS (
    SELECT method, if(n_raters = 0 OR n_rated = 0, 0,
        CASE method WHEN 'user_cf' THEN n_raters WHEN 'item_cf_top_k' THEN n_rated
                    ELSE n_similar END) AS n
    FROM (VALUES ('user_cf'), ('item_cf_top_k'), ('item_cf_lsh')) methods(method)
    LEFT JOIN loads ON true
)
SELECT method, count(n) AS n_requests, count(*) FILTER (n = 0) AS n_without,
       coalesce(sum(n), 0)::BIGINT AS n_comparisons, coalesce(max(n), 0) AS max_comparisons
FROM counted GROUP BY method"""
