"""Test point-in-time blocklist filtering of URL captures. All hosts are fictitious."""

import random
from datetime import datetime, timedelta

from farflung.llm.url_filter import extract_host, flag_blocked_captures
from tests.support import assert_same_rows, create_df, get_physical_plan

ENTRIES_SCHEMA = (
    "pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
)
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz, time string, pattern string"
ACTIONS = ["remove", "allow", "block"]
PATTERNS = [
    "example",
    "a.example",
    "a.example/x",
    "a.example/x/y",
    "b.a.example",
    "other.test/X",
]
MATCHING_PATTERNS_BY_URL = {
    "https://user@B.A.example.:8080//x/y/z?q=/#top": PATTERNS[:5],
    "http://a.example/x/y": PATTERNS[:4],
    "a.example/xy": PATTERNS[:2],
    "http://aa.example/x": PATTERNS[:1],
    "http://other.test/x?a.example": [],
    "http://a.example" + "/x" * 5000: PATTERNS[:3],
    "": [],
    None: [],
}


def get_expected_decision(entries, url, fetched_at):
    for pattern in reversed(MATCHING_PATTERNS_BY_URL[url] if fetched_at else []):
        history = [
            e
            for e in entries
            if e[0] == pattern and e[1] in ACTIONS and e[2] and e[2] <= fetched_at
        ]
        if history:
            _, action, _, expiry = max(
                history, key=lambda e: (e[2], ACTIONS.index(e[1]), e[3] or datetime.max)
            )
            if action != "remove" and fetched_at < (expiry or datetime.max):
                return action == "block", pattern, action
    return False, None, None


def test_decisions_match_blocklist_replay(spark, either_join):
    rng = random.Random(1)
    offsets = [
        timedelta(**{unit: n})
        for unit in ("microseconds", "hours", "weeks")
        for n in range(12)
    ]
    times = [
        None,
        datetime(1960, 1, 1),
        *(datetime(2025, 1, 1) + offset for offset in offsets),
    ]
    entries = [
        (
            rng.choice([*PATTERNS, None, ""]),
            rng.choice([*ACTIONS, "block", None]),
            rng.choice(times),
            rng.choice([None, rng.choice(times)]),
        )
        for _ in range(120)
    ]
    captures = [
        (url, time, "kept", "old")
        for url in MATCHING_PATTERNS_BY_URL
        for time in [*times, times[9]]
    ]
    flagged_df = flag_blocked_captures(
        create_df(spark, captures, CAPTURES_SCHEMA),
        create_df(spark, entries * 2, ENTRIES_SCHEMA),
    )
    expected = [
        (url, time, "kept", *get_expected_decision(entries, url, time))
        for url, time, *_ in captures
    ]
    assert_same_rows(flagged_df.drop("valid_from", "valid_to").collect(), expected)
    assert {row[5] for row in expected} == {"block", "allow", None}
    assert not any(
        operator in get_physical_plan(flagged_df)
        for operator in ("Python", "InArrow", "NestedLoop")
    )


def test_empty_blocklist_blocks_nothing(spark):
    captures_df = create_df(
        spark, [("http://[::1]:80/", datetime(2025, 1, 1), "", "")], CAPTURES_SCHEMA
    )
    flagged_df = flag_blocked_captures(
        captures_df, create_df(spark, [], ENTRIES_SCHEMA)
    )
    assert flagged_df.select(extract_host("url"), "blocked").collect() == [
        ("[::1]", False)
    ]
    assert flag_blocked_captures(
        captures_df.limit(0), create_df(spark, [], ENTRIES_SCHEMA)
    ).isEmpty()
