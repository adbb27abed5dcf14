"""Common table expressions (CTEs) shared by each query module's DuckDB reference SQL.

The statements are brute-force implementations intended for small tables. They validate the Spark
queries and share no algorithms with them.
"""

from __future__ import annotations

from tastelink.functions.hashing import AffineHashes

USABLE = (
    "user_id IS NOT NULL AND item_id IS NOT NULL AND coalesce(isfinite(rating), false)"
)

CELLS = f"""
cells AS (
    SELECT user_id, item_id, rating, rated_at,
           count(*) OVER (PARTITION BY user_id, item_id) AS n_rows
    FROM ratings WHERE {USABLE}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)"""

INTERACTIONS = """
interactions AS (
    SELECT DISTINCT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)"""

REQUESTS = """
requests AS (
    SELECT DISTINCT user_id, item_id FROM rating_requests
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)"""

LISTED = """
listed AS (
    SELECT DISTINCT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b
    FROM listed_pairs WHERE item_a <> item_b
)"""

MEANS = """
means AS (
    SELECT user_id, count(*) AS n, sum(rating) AS total, avg(rating) AS mean
    FROM train GROUP BY user_id
)"""

HELD_OUT = f"train AS (SELECT * FROM cells ANTI JOIN requests USING (user_id, item_id)), {MEANS}"
SPLIT = f"{CELLS}, {REQUESTS}, {HELD_OUT}"
FULL_TRAIN = f"{CELLS}, train AS (SELECT * FROM cells), {MEANS}"

ERROR_BUCKETS = """
    count(*) FILTER (round(error, 9) < 1) AS err_0,
    count(*) FILTER (floor(round(error, 9)) = 1) AS err_1,
    count(*) FILTER (floor(round(error, 9)) = 2) AS err_2,
    count(*) FILTER (floor(round(error, 9)) = 3) AS err_3,
    count(*) FILTER (round(error, 9) >= 4) AS err_4"""
RMSE = "sqrt(avg(error * error)) AS rmse"


def overlaps(source: str, kind: str = "item", over: str = "user_id") -> str:
    """Build CTEs for set `sizes` and the `overlap` of ordered pairs of distinct, intersecting sets."""
    return f"""
sizes AS (SELECT {kind}_id AS id, count(*) AS n FROM {source} GROUP BY ALL),
overlap AS (
    SELECT x.{kind}_id AS {kind}_a, y.{kind}_id AS {kind}_b, sa.n AS n_a, sb.n AS n_b,
           count(*) AS n_shared, count(*) / (sa.n + sb.n - count(*)) AS jaccard
    FROM {source} x
    JOIN {source} y ON x.{over} = y.{over} AND x.{kind}_id <> y.{kind}_id
    JOIN sizes sa ON sa.id = x.{kind}_id
    JOIN sizes sb ON sb.id = y.{kind}_id
    GROUP BY x.{kind}_id, y.{kind}_id, sa.n, sb.n
),
links AS (SELECT * FROM overlap WHERE jaccard >= 0.5),
similar_pairs AS (SELECT * FROM links WHERE {kind}_a < {kind}_b)"""


def signatures(source: str, hash_family: AffineHashes) -> str:
    """Build CTEs for each item's MinHash `signatures` and LSH `bands` of two hashes each."""
    m = hash_family.modulus
    min_hashes = ", ".join(
        f"min((({a} * (user_id::HUGEINT - 1) + {b}) % {m} + {m}) % {m})::BIGINT"
        for a, b in hash_family.coefficients
    )
    return f"""
signatures AS (
    SELECT item_id, count(*) AS n_users, [{min_hashes}] AS signature FROM {source} GROUP BY item_id
),
bands AS (
    SELECT item_id, band::INT AS band, signature[2 * band - 1] AS h1, signature[2 * band] AS h2
    FROM signatures, range(1, {hash_family.size // 2 + 1}) AS t(band)
),
agreements AS (
    SELECT x.item_id AS item_a, y.item_id AS item_b, min(band) AS first_band, count(*) AS n_bands
    FROM bands x JOIN bands y USING (band, h1, h2) WHERE x.item_id <> y.item_id GROUP BY ALL
)"""


def weights(kind: str, source: str = "train") -> str:
    """Build `<kind>_weights` with `pearson` and `directed` per correlated (`id`, `neighbor_id`).

    Deviations are scaled by the number of co-ratings, which keeps them exact for half-star ratings.
    """
    join_key = "item_id" if kind == "user" else "user_id"
    return f"""
{kind}_deviations AS (
    SELECT x.{kind}_id AS id, y.{kind}_id AS neighbor_id,
           x.rating * count(*) OVER pair - sum(x.rating) OVER pair AS own,
           y.rating * count(*) OVER pair - sum(y.rating) OVER pair AS other,
           y.rating * count(*) OVER pair - sum(x.rating) OVER pair AS other_from_own
    FROM {source} x JOIN {source} y ON x.{join_key} = y.{join_key} AND x.{kind}_id <> y.{kind}_id
    WINDOW pair AS (PARTITION BY x.{kind}_id, y.{kind}_id)
),
{kind}_weights AS (
    SELECT id, neighbor_id, count(*) AS n_shared,
           sum(own * other) / sqrt(sum(own * own) * sum(other * other)) AS pearson,
           sum(own * other_from_own)
               / sqrt(sum(own * own) * sum(other_from_own * other_from_own)) AS directed
    FROM {kind}_deviations GROUP BY id, neighbor_id HAVING sum(own * other) <> 0
),
{kind}_lists AS (
    SELECT id, row_number() OVER (
               PARTITION BY id ORDER BY round(pearson, 12) DESC, neighbor_id DESC)::INT AS rank,
           neighbor_id, pearson AS weight, n_shared
    FROM {kind}_weights WHERE pearson > 0 QUALIFY rank <= 10
)"""


def answers(
    name: str, neighbors_sql: str, score_sql: str = "sum(weight * rating) / sum(weight)"
) -> str:
    """Build CTE `name`, scoring each request from its neighbors with a user-mean fallback."""
    return f"""
{name} AS (
    SELECT user_id, item_id, coalesce({score_sql}, mean) AS prediction,
           count(weight) AS n_neighbors, ({score_sql}) IS NULL AS is_fallback
    FROM requests
    LEFT JOIN means USING (user_id)
    LEFT JOIN ({neighbors_sql}) USING (user_id, item_id)
    GROUP BY user_id, item_id, mean
)"""


def errors(*cte_names: str) -> str:
    """Build `errors`, the union of the given prediction CTEs with `method` and absolute `error`."""
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS method, * FROM {name}" for name in cte_names
    )
    method_values = ", ".join(f"('{name}')" for name in cte_names)
    return f"""
methods(method) AS (VALUES {method_values}),
errors AS (
    SELECT p.*, c.rating AS actual, abs(p.prediction - c.rating) AS error
    FROM ({union_sql}) p LEFT JOIN cells c USING (user_id, item_id)
)"""


ITEM_CF = f"""
{weights("item")},
ranked AS (
    SELECT r.user_id, r.item_id,
           row_number() OVER (
               PARTITION BY r.user_id, r.item_id
               ORDER BY round(pearson, 12) DESC, neighbor_id DESC)::INT AS rank,
           neighbor_id, pearson AS weight, t.rating
    FROM requests r
    JOIN train t ON t.user_id = r.user_id
    JOIN item_weights w ON w.id = r.item_id AND w.neighbor_id = t.item_id
    WHERE pearson > 0
),
{answers("item_cf", "SELECT * FROM ranked WHERE rank <= 10")}"""

USER_CF = f"""
{weights("user")},
raters AS (
    SELECT r.user_id, r.item_id, pearson AS weight,
           t.rating - (m.total - t.rating) / (m.n - 1) AS deviation
    FROM requests r
    JOIN train t ON t.item_id = r.item_id
    JOIN user_weights w ON w.id = r.user_id AND w.neighbor_id = t.user_id
    JOIN means m ON m.user_id = t.user_id
),
{answers("user_cf", "SELECT * FROM raters", "mean + sum(weight * deviation) / sum(abs(weight))")}"""
