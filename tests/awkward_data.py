"""A small synthetic test dataset covering data skew and data quality edge cases.

It has two hot items, two users who rate nearly everything, groups of items with identical raters, a
long chain of similar items, IDs at both ends of the 64-bit range, and deliberately malformed lines.
"""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

LOWEST, HIGHEST = -(2**63), 2**63 - 1
USER_IDS = [LOWEST, -8, -1, 0, 672, 2**31, *range(1, 45), HIGHEST]
ITEM_IDS = [LOWEST, HIGHEST, -8, -2, 0, 2**40, *range(10, 40)]
HOT_ITEM_IDS = [7, 1]
RATING_VALUES = [half_stars / 2 for half_stars in range(1, 11)]
START = datetime(2024, 1, 1, tzinfo=UTC)

MESSY_VALID_LINES = [
    ' 3 ,\t"11", "4.5" \r',
    "+0003,012,2.50e+00",
    '4,13,.5,17,"a remark, with ""quotes"" and ü"',
    "5,13,5.",
    "-0,14,-1",
    f"{HIGHEST},{LOWEST},3",
]
MALFORMED_LINES = [
    None,
    "",
    " \t\r",
    '""',
    '"',
    ",",
    "6",
    "6,15",
    "6,15,",
    "6;15;3",
    "6.0,15,3",
    "6,１５,3",
    '" 6",15,3',
    '""6"",15,3',
    f"{HIGHEST + 1},15,3",
    "6,15,NaN",
    "6,15,1e999",
    "6,15,3d",
    "6,15,0x1p1",
    '6,15,"3,5"',
    "6,15,3\n",
]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(5)
    pairs = _generate_rated_pairs(rng)
    ratings = [
        (user, item, 3.0 if user == 9 else rng.choice(RATING_VALUES))
        for user, item in pairs
    ]
    requests = rng.sample(pairs, len(pairs) // 6) + [
        pair for pair in pairs if pair[0] == 12
    ]
    requests += [
        (999, 10),
        (3, 999),
        (999, 999),
        *((user, 7) for user in USER_IDS[::9]),
    ]
    item_pairs = [
        (rng.choice(ITEM_IDS), rng.choice(ITEM_IDS + HOT_ITEM_IDS)) for _ in range(40)
    ]
    item_pairs += [
        (1, 7),
        (7, 1),
        (100, 101),
        (201, 200),
        (7, 999),
        (998, 999),
        (10, 10),
    ]
    return {
        "ratings": _generate_dirty_ratings(ratings, rng),
        "rating_requests": [
            *requests,
            *requests[:5],
            (None, 10),
            (3, None),
            (555, None),
        ],
        "listed_pairs": [*item_pairs, (None, 10), (10, None)],
        "rating_events": _generate_events(pairs, rng),
        "rating_lines": _build_line_rows('"user", item,rating', ratings),
        "request_lines": _build_line_rows("20,21", requests),
        "pair_lines": _build_line_rows("100,102", item_pairs),
    }


def _generate_rated_pairs(rng: random.Random) -> list[tuple[int, int]]:
    pairs = {
        (user, item)
        for user in USER_IDS
        for item in HOT_ITEM_IDS
        if rng.random() < 0.85
    }
    pairs |= {
        (user, item)
        for user in USER_IDS
        for item in rng.sample(ITEM_IDS, rng.randrange(6))
    }
    pairs |= {
        (user, item) for user in (HIGHEST, 7) for item in ITEM_IDS if rng.random() < 0.9
    }
    pairs |= {(HIGHEST, item) for item in range(300, 400)}
    pairs |= {(user, item) for user in (2, 3, 4, 5) for item in (100, 101, 102)}
    chain = rng.sample(range(200, 220), 20)
    pairs |= {
        (20 + i + offset, item) for i, item in enumerate(chain) for offset in range(3)
    }
    return sorted(pairs)


def _random_timestamp(rng: random.Random) -> datetime | None:
    return (
        None if rng.random() < 0.1 else START + timedelta(hours=11 * rng.randrange(6))
    )


def _generate_dirty_ratings(ratings: list[tuple], rng: random.Random) -> list[tuple]:
    rows = [(*row, _random_timestamp(rng)) for row in ratings]
    dirty_values = [*RATING_VALUES, 0.0, 8.0, -1.0, None, math.nan, math.inf, -math.inf]
    rows += [
        (*row[:2], rng.choice(dirty_values), _random_timestamp(rng))
        for row in rng.sample(ratings, 60)
    ]
    rows += [rows[0]] * 30
    rows += [(None, 10, 3.0, START), (556, None, 3.0, START), (557, 558, None, START)]
    rng.shuffle(rows)
    return rows


def _generate_events(pairs: list[tuple[int, int]], rng: random.Random) -> list[tuple]:
    keys = rng.sample(pairs, 150) + [(None, 10), (3, None)]
    keys += [
        (user, item) for user in (3, 4, 900, 901, 902) for item in (1, 7, 10, 11, 950)
    ]
    events = [
        (0, 900, 12, 4.0, False, datetime(1969, 12, 31, 23, 59, 59, 5, UTC), START)
    ]
    for event_id in range(1, 400):
        rating = rng.choice([*RATING_VALUES, *RATING_VALUES, None, math.nan])
        events.append(
            (
                event_id,
                *rng.choice(keys),
                rating,
                rng.random() < 0.2,
                _random_timestamp(rng),
                START,
            )
        )
    events += rng.sample(events, 40)
    rng.shuffle(events)
    return events


def _build_line_rows(first_line: str, rows: list[tuple]) -> list[tuple]:
    body = [",".join(map(str, row)) for row in rows]
    lines = [
        first_line,
        *body[:20],
        *MALFORMED_LINES,
        f" {first_line}\r",
        *body[20:],
        *MESSY_VALID_LINES,
    ]
    numbered = [
        (3 * i - 4, f"part_{i // 41}.csv", line) for i, line in enumerate(lines)
    ]
    return numbered[::-1]
