"""Small input tables covering data quality edge cases. All ids, names and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

NAN, INF = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2025, 1, 6, tzinfo=timezone.utc)

# Similar ids that must remain distinct, plus two ids whose sort order is reversed in UTF-16.
EDGE_CASE_IDS = [
    "same",
    "Same",
    " same",
    "same ",
    "sämé",
    "～",
    "\U0001f600",
    'a,"b',
    "x" * 300,
]
USER_IDS = [f"u{i}" for i in range(40)] + EDGE_CASE_IDS
BUSINESS_IDS = [f"b{i}" for i in range(16)] + EDGE_CASE_IDS


def build_tables() -> dict[str, list[tuple]]:
    """Return each table's rows in shuffled order, keyed by table name."""
    rng = random.Random(7)
    ratings = _make_ratings(rng)
    events = _make_events(rng)
    tables = {
        "ratings": _add_line_numbers(ratings, rng),
        "score_requests": _add_line_numbers(_make_requests(ratings, rng), rng),
        "user_profiles": _add_line_numbers(_make_user_profiles(rng), rng),
        "business_profiles": _add_line_numbers(_make_business_profiles(rng), rng),
        "rating_feed": _number_and_add_duplicates(events, rng),
        "request_feed": _number_and_add_duplicates(
            _make_live_requests(events, rng), rng
        ),
        "rating_lines": _add_line_numbers(
            [(line,) for line in _make_csv_lines(ratings, rng)], rng
        ),
        "request_lines": _add_line_numbers(
            [(line,) for line in _make_csv_lines(ratings, rng)], rng
        ),
        "user_lines": _add_line_numbers(
            [(line,) for line in _make_user_json_lines()], rng
        ),
        "business_lines": _add_line_numbers(
            [(line,) for line in _make_business_json_lines()], rng
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _add_line_numbers(rows, rng):
    """Prepend non-contiguous line numbers that start negative and exceed the 32-bit range."""
    return [((i - 5) * 2**31 + rng.randrange(1000), *row) for i, row in enumerate(rows)]


def _number_and_add_duplicates(rows, rng):
    numbered_rows = [(2**33 + i, *row, BASE_TIMESTAMP) for i, row in enumerate(rows)]
    return numbered_rows + rng.choices(numbered_rows, k=40)


def _random_stars(rng):
    return rng.choice([1.0, 2.0, 3.0, 3.5, 4.0, 4.0, 5.0, 5.0])


def _make_ratings(rng):
    rows = [
        (user, item, _random_stars(rng))
        for user in USER_IDS
        for item in rng.choices(BUSINESS_IDS, k=rng.randint(1, 12))
    ]
    rows += [(user, "hot", _random_stars(rng)) for user in USER_IDS[::2]]
    long_tail_items = [f"tail{i}" for i in range(40)]
    rows += [
        ("busy", item, rng.choice([2.0, 5.0]))
        for item in [*BUSINESS_IDS, *long_tail_items, "hot"]
    ]
    rows += [
        ("busier", item, rng.choice([1.0, 4.0]))
        for item in [*BUSINESS_IDS[::2], *long_tail_items[10:]]
    ]
    rows += [
        (rng.choice(USER_IDS), item, _random_stars(rng))
        for item in long_tail_items[::3]
    ]
    rows += [
        (f"fan{user_idx}", f"copy{item_idx}", _random_stars(rng))
        for user_idx in range(3)
        for item_idx in range(13)
    ]
    rows += [
        (f"fan{user_idx}", item, 3.7)
        for user_idx in range(4)
        for item in ("near_copy", "near_copy_too")
    ]
    rows += [
        (f"walker{item_idx + offset}", f"link{item_idx}", _random_stars(rng))
        for item_idx in range(14)
        for offset in range(3)
    ]
    rows += [("hermit", "cave", 2.0), ("hermit", "cave", 4.0), ("hermit", "cave", None)]
    rows += [
        ("starless", "b1", None),
        ("starless", "unstarred", NAN),
        ("fan0", "unstarred", INF),
    ]
    rows += [(None, "b1", 4.0), ("u1", None, 4.0), (None, None, None), ("", "", 3.0)]
    return rows + [("u2", "b2", 0.0), ("u3", "b2", 10.0), ("u4", "b2", -INF)]


def _make_requests(ratings, rng):
    rows = [
        (rng.choice(USER_IDS), rng.choice([*BUSINESS_IDS, "hot"]), _random_stars(rng))
        for _ in range(150)
    ]
    items = [*BUSINESS_IDS, "hot", "tail1", "tail12", "tail30", "cave", "copy3"]
    rows += [
        (user, item, _random_stars(rng))
        for user in ("busy", "busier")
        for item in items
    ]
    rows += rng.sample(ratings, 15) + rows[:10]
    rows += [
        ("hermit", "cave", 3.0),
        ("fan3", "copy1", 5.0),
        ("starless", "b1", 4.0),
        ("u1", "unstarred", 4.0),
    ]
    return rows + [
        ("new", "b1", 4.0),
        ("u1", "new", None),
        ("new", "new", NAN),
        (None, "b1", 2.0),
        ("u1", None, 9.0),
    ]


def _make_user_profiles(rng):
    signup_dates = [
        "2011-05-01",
        "2019-12-31 10:00:00",
        "2031-01-01",
        "1999",
        " 2010-01-01",
        "never",
        "",
        None,
        "٢٠١٠",
    ]
    return [
        (
            user,
            "Made Up",
            rng.choice([1.0, 8.0, 30.0, None, NAN]),
            rng.choice(signup_dates),
            rng.choice([2.5, 4.1, INF]),
        )
        for user in [*USER_IDS[3:], *USER_IDS[10:20], "busy", None, None]
    ]


def _make_business_profiles(rng):
    cities = ["Ömbi", " ömbi ", "ÖMBI", "Quay", "quay", "", "  ", None]
    categories = ["Cafés, Pubs", "CAFÉS,pubs, pubs,", " Gyms", ",", "", None]
    items = [*BUSINESS_IDS[2:], *BUSINESS_IDS[5:12], "hot", "unrated", None]
    items += [f"{prefix}{i}" for prefix in ("copy", "tail") for i in range(13)]
    return [
        (
            item,
            "Made Up",
            rng.choice(cities),
            rng.choice(categories),
            rng.choice([2.0, 3.5, 4.5, None, NAN]),
            rng.choice([3.0, 40.0, None, -INF]),
            rng.choice([1, 1, 1, 0, 0, 2, None]),
        )
        for item in items
    ]


def _make_events(rng):
    def random_timestamp():
        return BASE_TIMESTAMP + timedelta(hours=rng.randrange(0, 24 * 28, 6))

    users = [*USER_IDS[:8], "busy", "newcomer"]
    items = [*BUSINESS_IDS[:6], "hot", "opening"]
    rows = [
        (rng.choice(users), rng.choice(items), _random_stars(rng), random_timestamp())
        for _ in range(160)
    ]
    boundary_times = [
        BASE_TIMESTAMP + timedelta(days=7, microseconds=offset)
        for offset in (-1, 0, 0, 1)
    ]
    rows += [
        ("u1", "b1", float(stars), event_time)
        for stars, event_time in enumerate(boundary_times, start=1)
    ]
    rows += [
        ("u2", "b3", 5.0, BASE_TIMESTAMP.replace(year=year)) for year in (1969, 2090)
    ]
    rows += [(f"stranger{i}", "copy0", 3.0, random_timestamp()) for i in range(5)]
    rows += [
        ("hermit", "second_cave", None, None),
        ("walker3", "link0", 4.0, random_timestamp()),
    ]
    invalid_rows = [
        (None, "b1", 3.0, BASE_TIMESTAMP),
        ("u1", None, 3.0, BASE_TIMESTAMP),
        ("u1", "b4", NAN, BASE_TIMESTAMP),
        ("u1", "b4", 3.0, None),
    ]
    return rows + invalid_rows


def _make_live_requests(events, rng):
    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    lead_times = [
        timedelta(0),
        -microsecond,
        week,
        week + microsecond,
        timedelta(seconds=1.9),
        timedelta(days=3),
    ]
    rows = [
        (user, item, event_time - rng.choice(lead_times))
        for user, item, _, event_time in events[::2]
        if event_time
    ]
    return rows + [
        ("u1", "b1", None),
        (None, None, BASE_TIMESTAMP),
        ("new", "b1", BASE_TIMESTAMP),
    ]


def _make_csv_lines(ratings, rng):
    header = "user_id,business_id,stars"
    lines = [
        f"{rng.choice(USER_IDS[:20])},{rng.choice(BUSINESS_IDS[:20])},{_random_stars(rng)}"
        for _ in range(25)
    ]
    lines += [
        f"{user},{item},{stars}" for user, item, stars in rng.sample(ratings[:200], 8)
    ]
    lines += [f"stranger{i},copy1,3" for i in range(5)] + [
        "hermit,second_cave,1",
        "walker3,link0,+2.50",
    ]
    lines += [
        "busy,b1,3",
        "u1,b1,1",
        "u1,b1, 4 ,mobile,more",
        '"u1","b1",-1',
        " u1,b1 ,2",
        header,
        "",
        "   ",
        "\t",
    ]
    lines += [
        "u1;b1;3",
        "u1",
        "u1,b1",
        "u1,b1,",
        ",b1,3",
        "u1,,3",
        "u1,b1,NaN",
        "u1,b1,1e1",
        "u1,b1,.5",
        "u1,b1,５",
    ]
    return [header, *lines, f"{header} "]


def _make_malformed_json_lines(key):
    valid_json = json.dumps({key: "ghost"})
    invalid_id_lines = [
        json.dumps({key: value}) for value in (None, "", 7, ["ghost"])
    ] + ["{}"]
    return [
        "",
        "  ",
        "null",
        "3",
        f"[{valid_json}]",
        valid_json[:-1],
        f"{valid_json} x",
        f"{valid_json},{valid_json}",
        *invalid_id_lines,
    ]


def _make_user_json_lines():
    records = [
        {
            "user_id": "u5",
            "review_count": 3,
            "member_since": "2015-01-01",
            "average_stars": 4.25,
        },
        {"user_id": "u5", "review_count": None},
        {
            "average_stars": "3.5",
            "review_count": "12",
            "user_id": "sämé",
            "member_since": 2015,
        },
        {
            "user_id": "newcomer",
            "review_count": "many",
            "member_since": " 2020",
            "average_stars": True,
        },
        {
            "user_id": "u6",
            "review_count": 1e3,
            "average_stars": "1e0",
            "friends": {"review_count": 9},
        },
    ]
    return [
        *map(json.dumps, records),
        ' { "user_id" : "u7" } ',
        *_make_malformed_json_lines("user_id"),
    ]


def _make_business_json_lines():
    flags = [1, "0", 1.0, True, 2**31, "yes", None, "-3"]
    records = [
        {
            "business_id": f"b{i}",
            "attributes": {"stars": 1},
            "review_count": "7",
            "is_open": flag,
        }
        for i, flag in enumerate(flags)
    ]
    records += [
        {"business_id": "opening", "stars": stars, "is_open": 1} for stars in (2, 4.5)
    ]
    return [*map(json.dumps, records), *_make_malformed_json_lines("business_id")]
