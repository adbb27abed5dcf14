"""DuckDB reference SQL for the queries in `audiences`."""

from __future__ import annotations

from tastelink.config import NARROW_HASHES, WIDE_HASHES
from tastelink.plans.inputs_sql import INTERACTIONS, LISTED, overlaps, signatures

_OVERLAPS = f"{INTERACTIONS}, {overlaps('interactions')}"
_NARROW = signatures("interactions", NARROW_HASHES)

SIMILAR_ITEMS_EXACT = f"WITH {_OVERLAPS} SELECT * FROM similar_pairs"

SIMILAR_USERS_EXACT = f"""
WITH {INTERACTIONS}, {overlaps("interactions", "user", over="item_id")}
SELECT user_a, user_b, n_shared, jaccard FROM similar_pairs WHERE n_shared >= 2"""

SIMILAR_PAIRS_EXPORT = f"""
WITH {_OVERLAPS}
SELECT row_number() OVER (ORDER BY item_a, item_b) AS line_no,
       concat_ws(', ', item_a, item_b, printf('%.12g', jaccard)::DOUBLE) AS line
FROM similar_pairs"""

MORE_LIKE_THIS = f"""
WITH {_OVERLAPS}
SELECT item_a AS item_id,
       row_number() OVER (PARTITION BY item_a ORDER BY jaccard DESC, item_b DESC)::INT AS rank,
       item_b AS neighbor_id, n_shared, jaccard
FROM overlap QUALIFY rank <= 10"""

IDENTICAL_AUDIENCES = f"""
WITH {INTERACTIONS},
audiences AS (SELECT item_id, list(user_id ORDER BY user_id) AS users FROM interactions GROUP BY 1)
SELECT item_id, min(item_id) OVER same AS group_id, count(*) OVER same AS n_items,
       len(users) AS n_users
FROM audiences WINDOW same AS (PARTITION BY users) QUALIFY n_items > 1"""

ITEM_CLUSTERS = f"""
WITH RECURSIVE {_OVERLAPS},
chained(item_id, other) AS (
    SELECT id, id FROM sizes
    UNION SELECT item_id, item_b FROM chained JOIN links ON item_a = other
)
SELECT item_id, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM chained GROUP BY item_id"""

SIMILAR_ITEM_HOPS = f"""
WITH RECURSIVE {_OVERLAPS},
walks(item_id, neighbor_id, hops, strength) AS (
    SELECT item_a, item_b, 1, jaccard FROM links
    UNION
    SELECT item_id, item_b, hops + 1, strength * jaccard
    FROM walks JOIN links ON item_a = neighbor_id WHERE hops < 3
)
SELECT item_id, neighbor_id, min(hops) AS hops, max(strength) AS strength
FROM walks WHERE item_id <> neighbor_id GROUP BY ALL"""

EXACT_NEIGHBORHOOD_REACH = f"""
WITH {_OVERLAPS},
around AS (SELECT item_a, item_b FROM links UNION ALL SELECT id, id FROM sizes)
SELECT item_a AS item_id, count(DISTINCT item_b) - 1 AS n_neighbors,
       count(DISTINCT user_id) AS reach
FROM around JOIN interactions i ON i.item_id = item_b GROUP BY item_a"""

MINHASH_SIGNATURES = f"WITH {INTERACTIONS}, {_NARROW} SELECT * FROM signatures"

LSH_CANDIDATES = f"""
WITH {_OVERLAPS}, {signatures("interactions", WIDE_HASHES)}
SELECT item_a, item_b, n_bands::INT AS n_bands, coalesce(o.jaccard, 0) AS jaccard,
       coalesce(o.jaccard, 0) >= 0.5 AS is_similar
FROM agreements LEFT JOIN overlap o USING (item_a, item_b) WHERE item_a < item_b"""

LSH_BUCKET_PROFILE = f"""
WITH {INTERACTIONS}, {_NARROW},
buckets AS (SELECT band, count(*) AS n FROM bands GROUP BY band, h1, h2)
SELECT band::INT AS band, count(n) AS n_buckets, count(*) FILTER (n = 1) AS n_singletons,
       coalesce(max(n), 0) AS largest_bucket, coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS n_pairs
FROM range(1, 8) AS t(band) LEFT JOIN buckets USING (band) GROUP BY band"""

LSH_RECALL_BY_BANDS = f"""
WITH {_OVERLAPS}, {_NARROW},
truth AS (SELECT first_band FROM similar_pairs LEFT JOIN agreements USING (item_a, item_b)),
counts AS (
    SELECT k::INT AS n_bands, (SELECT count(*) FROM truth) AS n_true,
           (SELECT count(*) FROM truth WHERE first_band <= k) AS n_found
    FROM range(1, 8) AS t(k)
)
SELECT *, n_found / nullif(n_true, 0) AS recall FROM counts"""

SCORE_LISTED_PAIRS = f"""
WITH {_OVERLAPS}, {LISTED}
SELECT item_a, item_b, coalesce(sa.n, 0) AS n_a, coalesce(sb.n, 0) AS n_b,
       coalesce(o.n_shared, 0) AS n_shared,
       if(coalesce(sa.n, sb.n) IS NULL, NULL, coalesce(o.jaccard, 0)) AS jaccard,
       coalesce(o.jaccard, 0) >= 0.5 AS is_similar
FROM listed
LEFT JOIN overlap o USING (item_a, item_b)
LEFT JOIN sizes sa ON sa.id = item_a
LEFT JOIN sizes sb ON sb.id = item_b"""

PAIR_DISAGREEMENTS = f"""
WITH {_OVERLAPS}, {LISTED}
SELECT item_a, item_b,
       CASE WHEN jaccard IS NULL THEN 'listed_only'
            WHEN is_listed THEN 'both' ELSE 'found_only' END AS status,
       jaccard
FROM similar_pairs FULL JOIN (SELECT *, true AS is_listed FROM listed) USING (item_a, item_b)"""
