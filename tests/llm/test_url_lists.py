from collections import Counter
from datetime import datetime, timedelta

from meterhouse.llm.url_lists import apply_lists, build_validity_intervals
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import to_multiset

CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"
CHANGES_SCHEMA = "list_name string, action string, pattern string, changed_at timestamp_ntz, listed boolean"


def hour(n):
    return datetime(2024, 3, 8) + timedelta(hours=n)


def match_by_changelog_replay(changes, host, path, fetched_at):
    """Replay the changelog up to ``fetched_at`` and apply the most specific matching active entry."""
    state = {}
    for *entry, changed_at, listed in sorted(
        changes, key=lambda change: (change[3], not change[4])
    ):
        if fetched_at is None or changed_at <= fetched_at:
            state[tuple(entry)] = listed
    matches = []
    for list_name, action, pattern in (
        entry for entry, listed in state.items() if listed
    ):
        domain, slash, prefix = pattern.partition("/")
        if f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        ):
            matches.append(
                (len(domain), len(pattern), action == "allow", list_name, pattern)
            )
    return (not max(matches)[2], *max(matches)[3:]) if matches else (False, None, None)


def test_apply_lists_matches_changelog_replay(spark, rng):
    hosts = ["a.test", "m.a.test", "x.m.a.test", "ma.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    lists = [("spam", "block"), ("malware", "block"), ("appeals", "allow")]
    changes = [
        (
            *rng.choice(lists),
            rng.choice(hosts[:3]) + rng.choice(paths[:3]),
            hour(n),
            listed,
        )
        for n in range(0, 120, 4)
        for listed in (True, True, False, False, False)
    ]
    timestamps = [None, *map(hour, range(-4, 130, 2))]
    samples = [
        (rng.choice(hosts), rng.choice(paths), rng.choice(timestamps))
        for _ in range(1500)
    ]
    captures = table(
        spark,
        [(f"https://{host}{path}?x=1", ts) for host, path, ts in samples],
        CAPTURES_SCHEMA,
    )
    result = apply_lists(
        add_conflicting_columns(captures, "pattern day"),
        table(spark, changes, CHANGES_SCHEMA),
    )
    assert to_multiset(result.drop("listed_since")) == Counter(
        (
            f"https://{host}{path}?x=1",
            ts,
            "mine",
            *match_by_changelog_replay(changes, host, path, ts),
        )
        for host, path, ts in samples
    )


def test_validity_intervals_ignore_redundant_and_invalid_changes(spark):
    events = [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
        (4, True),
        (4, False),
        (5, True),
    ]
    changes = [
        ("spam", "block", "http://A.test/p/", hour(n), listed) for n, listed in events
    ]
    changes += [
        (None,) * 5,
        ("x", "warn", "b", hour(0), True),
        ("x", "block", "", hour(0), True),
    ]
    intervals = build_validity_intervals(table(spark, changes * 2, CHANGES_SCHEMA))
    assert to_multiset(intervals, "pattern", "valid_from", "valid_to") == {
        ("a.test/p", hour(1), hour(3)): 1,
        ("a.test/p", hour(5), None): 1,
    }


def test_handles_edge_case_urls(spark):
    # These are dummy credentials for the test.
    expected_blocked = {
        "HTTP://name:secret@WWW.Bad.test.:8080/x": True,
        "http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000: True,
        "http://10.0.0.1/": True,
        "http://11.0.0.1/": False,
        "http://bad.test@good.test/bad.test": False,
        "http://[::1]/": False,
        "::not a url": False,
        "": False,
        None: False,
    }
    changes = [
        ("spam", "block", pattern, hour(0), True)
        for pattern in ("bad.test", "10.0.0.1", "0.1")
    ]
    captures = table(
        spark, [(url, hour(0)) for url in expected_blocked], CAPTURES_SCHEMA
    )
    result = apply_lists(captures, table(spark, changes, CHANGES_SCHEMA))
    assert to_multiset(result, "url", "blocked") == Counter(expected_blocked.items())


def test_empty_tables(spark):
    captures = table(spark, [("a.test", None)], CAPTURES_SCHEMA)
    changes = table(spark, [], CHANGES_SCHEMA)
    assert to_multiset(apply_lists(captures, changes), "blocked") == {(False,): 1}
    assert apply_lists(captures.limit(0), changes).count() == 0
