"""Credential detection and redaction using only built-in Spark functions.

Strong rules identify a credential by its format alone. Weak candidates, such as a user name, a short password or a
host, are reported only near a supporting match from a partner rule. Candidates and partners are interval-joined
within scopes. Both come from the same text, so the join is a binary search over each row's sorted spans:
it needs no shuffle, and takes O(n log n) time for a text with n spans.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    exists,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cardsift.llm.arrays import partition_point, let, prefix_scan


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose spans are the leftmost non-overlapping matches of the Java regex `pattern`.

    Matches that fail the validation regex `check` are dropped. `clues` are prefilter substrings: every match contains
    one, so texts without any are skipped. A rule with `partners` is weak: its matches are reported only near a span
    of one of those kinds.
    """

    pattern: str
    check: str | None = None
    clues: tuple[str, ...] = ()
    partners: tuple[str, ...] = ()


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Patterns for credentials and their components. Spans with the same start offset are listed in this order.
RULES = {
    "assign": SecretRule(
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]+",
        check=rf"^\w+{_ASSIGNMENT_PATTERN}[A-Za-z0-9+/_.=-]{{8}}",
        clues=(":", "="),
    ),
    "access": SecretRule(r"AKIA[A-Z0-9]{12,}", clues=("AKIA",)),
    "hex": SecretRule(r"[0-9a-f]{32,}"),
    "identifier": SecretRule(
        rf"(?<![A-Za-z])(?i:user(?:_?name|_?id)?|login|uid|(?:client|app|account|key)[_-]?s?id){_ASSIGNMENT_PATTERN}[\w@+.-]+",
        clues=(":", "="),
        partners=("assign", "hex", "password", "key"),
    ),
    "password": SecretRule(
        rf"""(?i:password|passwd|passphrase|pwd|secret){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}|(?<=://)[^\s/:@]++:[^\s/@]++(?=@)""",
        clues=(":", "="),
        partners=("access", "identifier", "endpoint"),
    ),
    "key": SecretRule(
        r"(?<![\w+/-])[\w+/-]{20,}={0,2}",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        partners=("access", "identifier"),
    ),
    "endpoint": SecretRule(
        r"""(?<![a-z0-9+])[a-z][a-z0-9+]{1,15}+://[^\s/"'<>,;]+"""
        rf"|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[\w.-]++(?!://)(?::\d+)?",
        clues=(":", "="),
        partners=("assign", "access", "password"),
    ),
}

# A scope ends at a blank line, or before a [section] header in a configuration file.
SCOPE_BREAK = r"\n[\x20\t\r]*+\n|\n(?=\[[^\]\n]{1,80}\][\x20\t\r]*\n)"

_UTF32_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _find_match_spans(text: Column, rule: SecretRule) -> Column:
    """Return a rule's spans in order. Offsets are the cumulative lengths of the matches and the gaps between them."""

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )

        def span_if_valid(match: Column, end: Column) -> Column:
            return when(
                match.rlike(rule.check) if rule.check else lit(True),
                _span(end - length(match), end),
            )

        return when(
            size(matches) > 0,
            F.filter(zip_with(matches, ends, span_if_valid), isnotnull),
        )

    passes_prefilter = (
        reduce(operator.or_, map(text.contains, rule.clues))
        if rule.clues
        else lit(True)
    )
    return coalesce(
        when(
            passes_prefilter,
            let(regexp_extract_all(text, lit(rule.pattern), 0), compute_spans),
        ),
        array(),
    )


def _first_span_ending_at_or_after(spans: Column, position: Column) -> Column:
    """Return the first of the sorted, disjoint `spans` that ends at or after `position`, or null if none does."""
    return get(spans, partition_point(spans, lambda span: span["end"] < position))


def _context_window(span: Column, scope_breaks: Column, max_distance: int) -> Column:
    """Extend a span by `max_distance` characters on each side, clipped to its scope."""
    return let(
        partition_point(
            scope_breaks, lambda scope_break: scope_break["end"] <= span["start"]
        ),
        lambda scope_index: _span(
            greatest(
                span["start"] - max_distance, get(scope_breaks, scope_index - 1)["end"]
            ),
            least(span["end"] + max_distance, get(scope_breaks, scope_index)["start"]),
        ),
    )


def _filter_near_partners(
    candidates: Column, partners: Column, scope_breaks: Column, max_distance: int
) -> Column:
    """Keep the candidates whose context window overlaps or touches a span in any of the `partners` arrays."""

    def has_partner(window: Column) -> Column:
        return exists(
            partners,
            lambda spans: _first_span_ending_at_or_after(spans, window["start"])[
                "start"
            ]
            <= window["end"],
        )

    return F.filter(
        candidates,
        lambda span: let(
            _context_window(span, scope_breaks, max_distance), has_partner
        ),
    )


def _drop_contained_spans(candidates: Column, reported: Column) -> Column:
    """Drop the candidates that are fully contained in a span in any of the `reported` arrays."""

    def is_contained(span: Column) -> Column:
        return exists(
            reported,
            lambda spans: _first_span_ending_at_or_after(spans, span["end"])["start"]
            <= span["start"],
        )

    return F.filter(candidates, lambda span: ~is_contained(span).eqNullSafe(True))


def _inherit_partner_prefilters(
    kind: str, rules: Mapping[str, SecretRule]
) -> SecretRule:
    """Give a weak rule without prefilters those of its partners, since it is only reported where a partner matches."""
    rule = rules[kind]
    partner_prefilters = [rules[partner].clues for partner in rule.partners]
    if rule.clues or not all(partner_prefilters):
        return rule
    return replace(rule, clues=tuple(sorted(set().union(*partner_prefilters))))


def _find_scope_breaks_if_needed(
    text: Column, spans_by_kind: Column, rules: Mapping[str, SecretRule]
) -> Column:
    n_candidates = sum(
        (size(spans_by_kind[kind]) for kind, rule in rules.items() if rule.partners),
        lit(0),
    )
    return when(n_candidates > 0, _find_match_spans(text, SecretRule(SCOPE_BREAK)))


def find_secret_spans(
    text: Column | str, max_distance: int = 200, rules: Mapping[str, SecretRule] = RULES
) -> Column:
    """Return all credentials in a text as an array of `kind`, `start` and `end` (in code points, end exclusive).

    A span covers its whole match, so an assignment includes the variable name. Every match of a strong rule is
    reported. A weak candidate is reported if a partner is within `max_distance` characters in the same scope, unless
    the candidate is contained in a strong span. Spans of different kinds can overlap; they are sorted by start, with
    ties broken by rule order. A null or empty text returns an empty array.
    """
    kinds = list(rules)

    def collect_findings(spans_by_kind: Column, scope_breaks: Column) -> Column:
        strong_spans = array(
            *(spans_by_kind[kind] for kind, rule in rules.items() if not rule.partners)
        )

        def get_rule_spans(kind: str) -> Column:
            spans = spans_by_kind[kind]
            if partners := [spans_by_kind[partner] for partner in rules[kind].partners]:
                spans = _filter_near_partners(
                    _drop_contained_spans(spans, strong_spans),
                    array(*partners),
                    scope_breaks,
                    max_distance,
                )
            rule_index = lit(kinds.index(kind)).alias("rule")
            return transform(
                spans,
                lambda span: struct(
                    span["start"].alias("start"), rule_index, span.alias("span")
                ),
            )

        def to_finding(entry: Column) -> Column:
            kind = get(lit(kinds), entry["rule"])
            return struct(
                kind.alias("kind"),
                entry["start"].alias("start"),
                entry["span"]["end"].alias("end"),
            )

        return transform(sort_array(concat(*map(get_rule_spans, kinds))), to_finding)

    def scan(content: Column) -> Column:
        spans_by_kind = struct(
            *(
                _find_match_spans(
                    content, _inherit_partner_prefilters(kind, rules)
                ).alias(kind)
                for kind in kinds
            )
        )
        return let(
            spans_by_kind,
            lambda spans: let(
                _find_scope_breaks_if_needed(content, spans, rules),
                lambda scope_breaks: collect_findings(spans, scope_breaks),
            ),
        )

    return let(coalesce(text, lit("")), scan)


def redact(text: Column | str, spans: Column, mask: str = "[REDACTED]") -> Column:
    """Replace the sorted `spans` in `text` with `mask`, merging overlapping or adjacent spans. Null stays null."""

    def slice_utf32(utf32_bytes: Column, start: Column, end: Column) -> Column:
        segment = substring(
            utf32_bytes, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
        )
        return decode(concat(lit(_UTF32_BOM), segment), "UTF-32")

    def apply_mask(secrets: Column) -> Column:
        gap_starts = array_prepend(prefix_scan(secrets["end"], greatest), 0)
        gaps = zip_with(gap_starts, array_append(secrets["start"], length(text)), _span)
        unmasked_spans = F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == size(secrets)),
        )
        # Seeking to a character offset takes a linear scan in UTF-8, but constant time in fixed-width UTF-32.
        segments = let(
            encode(make_valid_utf8(text), "UTF-32"),
            lambda utf32_bytes: transform(
                unmasked_spans,
                lambda gap: slice_utf32(utf32_bytes, gap["start"], gap["end"]),
            ),
        )
        return coalesce(when(size(secrets) > 0, array_join(segments, mask)), text)

    return let(spans, apply_mask)


def scan_secrets(docs: DataFrame, max_distance: int = 200) -> DataFrame:
    """Add a `secrets` column with the result of `find_secret_spans` for each `text`.

    All rows are kept, including duplicates. Other columns pass through, but an existing `secrets` column is replaced.
    """
    return docs.withColumn("secrets", find_secret_spans("text", max_distance))


def redact_secrets(
    docs: DataFrame, max_distance: int = 200, mask: str = "[REDACTED]"
) -> DataFrame:
    """Mask every credential in `text`, keeping all rows and columns. Texts without credentials are unchanged."""
    return docs.withColumn(
        "text", redact("text", find_secret_spans("text", max_distance), mask)
    )
