"""Point-in-time filtering of crawled pages against a URL blocklist.

The blocklist is a timestamped change log. Each change starts a validity interval that ends at the entry's next
change. An as-of join matches each capture to the entries that were active at its fetch time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    element_at,
    explode,
    lit,
    lower,
    max_by,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    when,
)

from cardsift.operators.blocks import descending
from cardsift.operators.history import RunningAggregate, add_history_features
from cardsift.operators.lookup import join_lookup
from cardsift.operators.relational import union_by_name
from cardsift.sources.scratch import materialize

# Supported actions in ascending precedence, which breaks ties between changes with the same entry and timestamp.
ACTIONS = ("remove", "allow", "block")

_INTERVAL_COLUMNS = ("entry", "action", "valid_from", "valid_to")
# An optional scheme, optional credentials, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#\s]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"


def _host_labels(url: Column | str) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column | str) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _format_address(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _take_last(items: Column, count: Column | int) -> Column:
    return reverse(F.slice(reverse(items), 1, count))


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Convert a change log (`entry`, `action`, `dated_at`) to intervals (`entry`, `action`, `valid_from`, `valid_to`).

    An entry is a host with an optional path, and also matches subdomains and subpaths. Scheme, credentials, port,
    query, fragment and host case are ignored. 'block' and 'allow' start an interval that ends at the entry's next
    change. `valid_to` is exclusive, and null for open-ended intervals.

    Changes without a host, a timestamp or one of the `ACTIONS` are dropped, as are other columns. Changes are
    deduplicated by entry and timestamp, with precedence 'block' > 'allow' > 'remove'.
    """
    normalized = changes.filter(size(_host_labels("entry")) > 0).select(
        _format_address(_host_labels("entry"), _path_segments("entry")).alias("entry"),
        col("dated_at").cast("timestamp").alias("valid_from"),
        array_position(lit(list(ACTIONS)), col("action")).cast("int").alias("strength"),
    )
    valid = normalized.filter(col("valid_from").isNotNull() & (col("strength") > 0))
    deduplicated = materialize(
        valid.groupBy("entry", "valid_from").agg(F.max("strength").alias("strength"))
    )
    next_change = RunningAggregate(
        {"valid_to": (F.min, col("valid_from"))}, include_current=False
    )
    intervals = add_history_features(
        deduplicated, ["entry"], [descending("valid_from")], next_change
    )
    with_action = intervals.withColumn(
        "action", element_at(lit(list(ACTIONS)), col("strength"))
    )
    return with_action.filter(col("action") != "remove").select(*_INTERVAL_COLUMNS)


def _explode_candidate_entries(keyed_captures: DataFrame) -> DataFrame:
    """Explode each (`site`, `at`) row into every `entry` that could match the site, with its `specificity`."""
    parts = keyed_captures.select(
        "site",
        "at",
        _host_labels("site").alias("labels"),
        _path_segments("site").alias("segments"),
    )
    parts = parts.withColumn("n_labels", explode(sequence(lit(1), size("labels"))))
    parts = parts.withColumn("n_segments", explode(sequence(lit(0), size("segments"))))
    entry = _format_address(
        _take_last(col("labels"), col("n_labels")), F.slice("segments", 1, "n_segments")
    )
    return parts.select(
        "site",
        "at",
        entry.alias("entry"),
        struct("n_labels", "n_segments").alias("specificity"),
    )


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the probe rows whose `entry` is active at timestamp `at`, with the matching `interval`.

    Intervals and probes are unioned into one timeline per entry, and the latest interval is forward-filled onto each
    probe. This avoids joining a probe to every interval of its entry, and lets hot keys be split across tasks.
    """
    interval = struct("valid_from", "valid_to", "entry", "action")
    starts = intervals.select(
        "entry", col("valid_from").alias("at"), interval.alias("opened")
    )
    timeline = union_by_name(
        starts.withColumn("is_probe", lit(False)),
        probes.withColumn("is_probe", lit(True)),
    )
    latest_interval = RunningAggregate({"interval": (F.max, col("opened"))})
    filled = add_history_features(
        timeline, ["entry"], ["at", "is_probe", "site"], latest_interval
    )
    is_expired = (col("interval.valid_to") <= col("at")).eqNullSafe(True)
    return filled.filter(col("is_probe") & col("interval").isNotNull() & ~is_expired)


def apply_url_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match each capture's `url` against the rules from `build_validity_intervals` that were active at `fetched_at`.

    The most specific match (longest host, then longest path) applies, so an 'allow' can override a broader 'block'.
    Its `entry`, `action`, `valid_from` and `valid_to` are added, along with a `blocked` flag.

    Captures with no matching rule, no host or no timestamp get null rule columns and are not blocked. All rows are
    preserved, including duplicates. Existing columns with these five names are overwritten; others pass through.
    """
    intervals = materialize(intervals.select(*_INTERVAL_COLUMNS))
    depths = intervals.agg(
        *(
            F.max(size(get_parts("entry")))
            for get_parts in (_host_labels, _path_segments)
        )
    ).first()
    max_labels, max_segments = (depth or 0 for depth in depths)

    # Truncate URLs to the maximum host and path depth of any entry, since deeper parts cannot affect matching.
    site = _format_address(
        _take_last(_host_labels("url"), max_labels),
        F.slice(_path_segments("url"), 1, max_segments),
    )
    keyed_captures = captures.drop(*_INTERVAL_COLUMNS, "blocked").select(
        when(size(_take_last(_host_labels("url"), max_labels)) > 0, site).alias("site"),
        col("fetched_at").cast("timestamp").alias("at"),
        struct("*").alias("capture"),
    )
    probes = _explode_candidate_entries(keyed_captures.dropna(subset=["site", "at"]))
    matched_probes = join_lookup(
        probes, intervals.select("entry").distinct(), ["entry"], "left_semi"
    )
    active_rules = _join_as_of(materialize(matched_probes.distinct()), intervals)
    best_matches = materialize(
        active_rules.groupBy("site", "at").agg(
            max_by("interval", "specificity").alias("interval")
        )
    )

    rule_columns = [col("interval")[name].alias(name) for name in _INTERVAL_COLUMNS]
    blocked = col("interval.action").eqNullSafe("block").alias("blocked")
    return join_lookup(keyed_captures, best_matches, ["site", "at"]).select(
        "capture.*", *rule_columns, blocked
    )
