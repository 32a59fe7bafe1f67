"""Tests for point-in-time blocklist matching by capture date. All URLs and lists are synthetic."""

import random
from datetime import date, datetime, time, timedelta

from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from tests.rows import values
from tripmart.llm.urls import ACTIONS, flag_blocked_captures, build_validity_intervals


def day(offset):
    return None if offset is None else date(2025, 1, 1) + timedelta(offset)


def entries(spark, rows):
    schema = "list_name string, pattern string, action string, listed_on date, expires_on date"
    return spark.createDataFrame(
        [(*row[:3], day(row[3]), day(row[4])) for row in rows], schema
    )


def make_captures_df(spark, rows):
    rows = [
        (n, url, None if offset is None else datetime.combine(day(offset), time.max))
        for n, (url, offset) in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "n int, url string, fetched_at timestamp_ntz")


def is_blocked_as_of(history, host, path, as_of_day):
    """Return whether a capture is blocked by replaying the list entries up to `as_of_day`."""
    state = {}
    sorted_history = sorted(
        history, key=lambda row: (row[3], ACTIONS.index(row[2]), row[4] or 999)
    )
    for list_name, pattern, action, listed_on, expires_on in sorted_history:
        if listed_on <= as_of_day:
            state[list_name, pattern] = (
                action if as_of_day < (expires_on or 999) else "remove"
            )
    best_matches = {}
    for (list_name, pattern), action in state.items():
        domain, _, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and (
            not prefix or f"{path}/".startswith(f"{prefix}/")
        )
        if is_match and action != "remove":
            best_matches[list_name] = max(
                best_matches.get(list_name, ()), (len(domain), len(prefix), action)
            )
    return any(action == "block" for *_, action in best_matches.values())


def test_blocked_flags_match_history_replay(spark, as_if_large):
    rng = random.Random(0)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test"]
    paths = ["", "p", "p/q", "pq"]
    history = [
        (
            rng.choice(["spam", "malware"]),
            f"{rng.choice(hosts)}/{rng.choice(paths)}",
            rng.choice(ACTIONS),
            rng.randrange(30),
            rng.choice([None, rng.randrange(1, 40)]),
        )
        for _ in range(150)
    ]
    lookups = [
        (host, path, offset)
        for host in hosts
        for path in paths
        for offset in range(-1, 41)
    ] * 2
    captures_df = make_captures_df(
        spark, [(f"https://{host}/{path}?q=1", n) for host, path, n in lookups]
    )
    flagged_df = flag_blocked_captures(
        captures_df, entries(spark, history + history[:20])
    )
    assert values(flagged_df, "n", "blocked") == [
        (n, is_blocked_as_of(history, *row)) for n, row in enumerate(lookups)
    ]


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("block", 0, None),
        ("block", 2, None),
        ("remove", 5, None),
        ("block", 7, 9),
    ]
    history += [
        ("block", 11, None),
        ("allow", 12, None),
        ("unknown", 13, None),
        (None, 14, None),
    ]
    rows = [("spam", "HTTP://A.Test./", *entry) for entry in history]
    rows += [
        ("spam", None, "block", 0, None),
        ("spam", "/p", "block", 0, None),
        (None,) * 5,
    ]
    assert values(
        build_validity_intervals(entries(spark, rows)),
        "valid_from",
        "valid_to",
        "pattern",
        "action",
    ) == [
        (day(0), day(5), "a.test", "block"),
        (day(7), day(9), "a.test", "block"),
        (day(11), day(12), "a.test", "block"),
        (day(12), None, "a.test", "allow"),
    ]


def test_handles_edge_case_urls(spark):
    blocked_urls = [
        "HTTPS://u:p@WWW.A.test.:8080#x",
        "a.test",
        "//a.test/",
        "x." * 50_000 + "a.test",
    ]
    allowed_urls = [
        None,
        "",
        "not a url",
        "http://a.test@b.test/",
        "http://b.test/a.test",
        "http://[::1]/",
    ]
    captures_df = make_captures_df(
        spark, [(url, 1) for url in blocked_urls + allowed_urls] + [("a.test", None)]
    )
    flagged_df = flag_blocked_captures(
        captures_df, entries(spark, [(None, "a.test", "block", 0, None)])
    )
    actual = [row[1:] for row in values(flagged_df, "n", "blocked", "pattern")]
    assert actual == [(True, "a.test")] * 4 + [(False, None)] * 7


def test_handles_conflicting_columns_and_empty_inputs(spark):
    captures_df = with_conflicting_columns(
        make_captures_df(spark, [("a.test", 1)]),
        "blocked",
        "verdict",
        "asked",
        "action",
    )
    entries_df = with_conflicting_columns(
        entries(spark, [("spam", "a.test", "block", 0, None)]), "day", "entry"
    )
    assert_columns_preserved(
        flag_blocked_captures(captures_df, entries_df), captures_df, "blocked"
    )
    assert values(
        flag_blocked_captures(captures_df, entries(spark, [])), "blocked"
    ) == [(False,)]
    assert (
        flag_blocked_captures(make_captures_df(spark, []), entries_df).collect() == []
    )
