"""DuckDB reference SQL for the queries in `matrix`."""

from __future__ import annotations

from tastelink.plans.inputs_sql import CELLS, INTERACTIONS, SPLIT, USABLE


def _paginate_sql(source: str, group_col: str, member_col: str) -> str:
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {group_col} ORDER BY {member_col})"
    )
    return (
        f"(SELECT *, (({row_number_sql} - 1) // 1000 + 1)::INT AS page FROM {source})"
    )


def _profile_pages(group_col: str, member_col: str) -> str:
    return f"""
WITH {CELLS},
totals AS (SELECT {group_col}, count(*) AS n_ratings, avg(rating) AS mean_rating FROM cells GROUP BY 1)
SELECT {group_col}, page, n_ratings, mean_rating,
       list(struct_pack({member_col}, rating) ORDER BY {member_col}) AS profile
FROM {_paginate_sql("cells", group_col, member_col)} JOIN totals USING ({group_col}) GROUP BY ALL"""


RATING_MATRIX = f"WITH {CELLS} SELECT * FROM cells"

RATINGS_AUDIT = f"""
WITH {CELLS},
usable AS (SELECT * FROM ratings WHERE {USABLE}),
conflicts AS (SELECT 1 FROM usable GROUP BY user_id, item_id HAVING count(DISTINCT rating) > 1),
users AS (SELECT count(*) AS n FROM cells GROUP BY user_id),
items AS (SELECT count(*) AS n FROM cells GROUP BY item_id)
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM ratings WHERE user_id IS NULL OR item_id IS NULL) AS n_null_id,
       (SELECT count(*) FROM ratings
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND NOT ({USABLE})) AS n_bad_rating,
       count(*) AS n_cells,
       (SELECT count(*) FROM usable) - count(*) AS n_surplus,
       (SELECT count(*) FROM conflicts) AS n_conflicts,
       (SELECT count(*) FROM users) AS n_users,
       (SELECT count(*) FROM items) AS n_items,
       (SELECT max(n) FROM users) AS max_user_cells,
       (SELECT max(n) FROM items) AS max_item_cells,
       min(rating) AS min_rating,
       max(rating) AS max_rating
FROM cells"""

HOLDOUT_SPLIT = f"""
WITH {SPLIT}
SELECT user_id, item_id, rating, 'train' AS role FROM train
UNION ALL
SELECT user_id, item_id, rating, if(rating IS NULL, 'unrated', 'test')
FROM requests LEFT JOIN cells USING (user_id, item_id)"""

USER_PROFILES = f"""
WITH {CELLS}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       list(struct_pack(item_id, rating) ORDER BY item_id) AS profile
FROM cells GROUP BY user_id"""

USER_PROFILE_PAGES = _profile_pages("user_id", "item_id")

ITEM_PROFILES = _profile_pages("item_id", "user_id")

ITEM_AUDIENCES = f"""
WITH {INTERACTIONS}
SELECT item_id, page, list(user_id ORDER BY user_id) AS users
FROM {_paginate_sql("interactions", "item_id", "user_id")} GROUP BY ALL"""
