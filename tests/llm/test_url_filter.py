import random
from datetime import datetime, timedelta, timezone

from pyspark.sql.functions import unix_seconds

from cardsift.llm.url_filter import ACTIONS, apply_url_rules, build_validity_intervals
from cardsift.session import create_small_dataframe
from tests.llm.corpus import to_sorted_tuples, with_clashing_columns
from tests.scenarios import disable_lookup_broadcast


def make_timestamped_df(spark, rows, schema):
    """Create a DataFrame, converting the last column from days since the epoch to a timestamp."""
    epoch = datetime.fromtimestamp(0, timezone.utc)
    return create_small_dataframe(
        spark,
        [(*row, None if day is None else epoch + timedelta(day)) for *row, day in rows],
        schema,
    )


def to_epoch_day(column):
    return (unix_seconds(column) / 86_400).cast("int")


def build_intervals(spark, changes):
    changelog_df = make_timestamped_df(
        spark, changes, "entry string, action string, dated_at timestamp"
    )
    return build_validity_intervals(with_clashing_columns(changelog_df))


def run_capture_filter(spark, captures, changes):
    captures_df = with_clashing_columns(
        make_timestamped_df(spark, captures, "url string, fetched_at timestamp")
    )
    return apply_url_rules(captures_df, build_intervals(spark, changes))


def test_validity_interval_ends_at_next_change(spark):
    changes = [
        ("a.test", "block", 1),
        ("HTTP://A.test./", "block", 1),
        ("a.test", "remove", 4),
        ("a.test", "allow", 6),
    ]
    changes += [
        ("b.test", "remove", 2),
        ("b.test", "block", 2),
        ("b.test", "allow", 2),
        ("c.test", "remove", 1),
    ]
    changes += [(None, "block", 1), ("/path", "block", 1)]
    changes += [("a.test", None, 2), ("a.test", "?", 2), ("a.test", "block", None)]
    actual = build_intervals(spark, changes).select(
        "entry", "action", to_epoch_day("valid_from"), to_epoch_day("valid_to")
    )
    expected = [
        ("a.test", "block", 1, 4),
        ("a.test", "allow", 6, None),
        ("b.test", "block", 2, None),
    ]
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


def test_most_specific_active_rule_applies_to_edge_case_captures(spark):
    changes = [
        ("bad.test", "block", 2),
        ("bad.test", "remove", 8),
        ("bad.test/ok", "allow", 4),
        ("[::1]", "block", 0),
    ]
    cases = {
        ("http://bad.test", 1): None,
        ("http://bad.test", 2): "bad.test",
        ("http://bad.test", 8): None,
        (" HTTPS://me:pw@WWW.Bad.Test.:8080/x?y#z", 3): "bad.test",
        ("http://bad.test/ok/page", 3): "bad.test",
        ("http://bad.test//ok/page", 4): "bad.test/ok",
        ("http://bad.test/okay", 5): "bad.test",
        ("http://notbad.test", 5): None,
        ("http://bad.test@good.test/bad.test?u=bad.test", 5): None,
        ("http://[::1]:80/", 5): "[::1]",
        ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 5): "bad.test",
        ("http://bad.test", None): None,
        ("", 5): None,
        (None, 5): None,
    }
    result = run_capture_filter(spark, [*cases, *cases], changes)
    result = result.select(
        "url", to_epoch_day("fetched_at"), "entry", "blocked", "site", "at"
    )
    expected = [
        (*capture, entry, entry in ("bad.test", "[::1]"), "mine", "mine")
        for capture, entry in cases.items()
    ]
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected * 2)


def test_skewed_host_with_many_changes_matches_changelog_replay(spark):
    rng = random.Random(0)

    def generate_url():
        host = rng.choice(["hot.test"] * 3 + ["a.hot.test", "b.test", "test"])
        return host + rng.choice(["", "", "/x", "/x/y", "/z"])

    changes = [
        (generate_url(), rng.choice(ACTIONS), rng.randrange(200)) for _ in range(600)
    ]
    captures = [(generate_url(), rng.randrange(200)) for _ in range(2_000)]

    def replay_changelog(url, day):
        history = sorted(
            (change_day, ACTIONS.index(action), entry, action)
            for entry, action, change_day in changes
            if change_day <= day
        )
        host, _, path = url.partition("/")
        matching_rules = [
            (len(rule_host), len(rule_path), entry, action)
            for entry, action in {
                entry: action for _, _, entry, action in history
            }.items()
            for rule_host, _, rule_path in [entry.partition("/")]
            if action != "remove"
            and f".{host}".endswith(f".{rule_host}")
            and path.startswith(rule_path)
        ]
        return max(matching_rules, default=(0, 0, None, None))[2:]

    with disable_lookup_broadcast(spark):
        result = (
            run_capture_filter(spark, captures, changes)
            .select("url", to_epoch_day("fetched_at"), "entry", "action")
            .collect()
        )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (*capture, *replay_changelog(*capture)) for capture in captures
    )


def test_filter_handles_empty_rules_and_empty_captures(spark):
    assert [
        row.blocked
        for row in run_capture_filter(spark, [("http://a.test", 1)], []).collect()
    ] == [False]
    assert run_capture_filter(spark, [], [("a.test", "block", 1)]).collect() == []
