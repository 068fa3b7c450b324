"""Credential detection in text using regex rules and entropy thresholds.

The scan is one projection of built-in functions: it needs no shuffle and no Python worker.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    get,
    instr,
    least,
    length,
    lit,
    overlay,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from boostframe.functions.columns import any_of, bind
from boostframe.llm.arrays import positions, cumulative_sums
from boostframe.llm.shapes import text_or_empty


@dataclass(frozen=True)
class RegexRule:
    """Reports the leftmost, non-overlapping matches of `pattern` whose `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class EntropyRule:
    """Reports runs of `alphabet` where any `window` consecutive characters reach `min_bits` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self):
        if not 1 < self.window < 128:
            raise ValueError("an entropy window holds 2 to 127 characters")

    @property
    def pattern(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


REGEX_RULES = (
    RegexRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    RegexRule("access", "AKIA[A-Z0-9]{14,}"),
    RegexRule("hex", "[0-9a-f]{16,}"),
)
# Each threshold is about two standard deviations below the entropy of a random window over its alphabet.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 20, 3.0),
    EntropyRule("entropy_base32", string.ascii_uppercase + "234567", 20, 3.45),
    EntropyRule(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)
# Known false positives: strings that look random but are not secrets.
ALLOW_LIST = (
    r"^[^0-9]*$",  # words and identifiers
    r"^[0-9]*$",  # numbers
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity digests
    r"[/_-][a-z]{3,}+[/_-][a-z]{3,}+[/_-]",  # paths and slugs
    r"(?i)example|sample|dummy|placeholder|changeme|abcdefgh|01234567",  # placeholders and alphabets
)

# Sums of count * log2(count) are stored as fixed-point integers to avoid rounding drift as the window slides.
_FIXED_POINT_SCALE = 1 << 32


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "secrets",
    regex_rules: Sequence[RegexRule] = REGEX_RULES,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace `output_col` with an array of (kind, start, end, entropy) spans, in code points, end exclusive.

    Spans are sorted by start, with ties broken by rule order (regex rules first). A regex span covers the full match
    and has null entropy. The allow list applies only to entropy matches. Every row, including duplicates, is scanned
    independently; null or empty text yields no spans.
    """
    text = text_or_empty(text_col)
    spans_by_rule = [_rule_spans(text, rule) for rule in regex_rules] + [
        _entropy_spans(text, rule, allow_list) for rule in entropy_rules
    ]

    def tag_spans(spans: Column, rule_index: int, kind: str) -> Column:
        tags = lit(rule_index).alias("order"), lit(kind).alias("kind")
        return transform(
            spans,
            lambda span: struct(span.start.alias("start"), *tags, span.alias("span")),
        )

    def to_output_struct(entry: Column) -> Column:
        span_fields = (
            entry.span[name].alias(name) for name in ("start", "end", "entropy")
        )
        return struct(entry.kind.alias("kind"), *span_fields)

    kinds = [rule.kind for rule in (*regex_rules, *entropy_rules)]
    sorted_spans = sort_array(
        concat(
            *(tag_spans(spans, i, kinds[i]) for i, spans in enumerate(spans_by_rule))
        )
    )
    return docs.withColumn(output_col, transform(sorted_spans, to_output_struct))


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any `window` consecutive characters of `candidate`.

    Each step updates only the counts of the characters leaving and entering the window. The counts are stored as
    a string with one character per alphabet symbol, since `overlay` replaces a character cheaply.
    """
    terms = [0] + [
        round(count * math.log2(count) * _FIXED_POINT_SCALE)
        for count in range(1, window + 1)
    ]
    term_lookup = lit(terms).cast("array<long>")

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_count(state: Column, char_index: Column, delta: int) -> Column:
        count = F.ascii(substring(state.counts, char_index, 1))
        total = state.total - get(term_lookup, count) + get(term_lookup, count + delta)
        return make_state(
            overlay(state.counts, F.char(count + delta), char_index), total, state.least
        )

    def find_min_total(char_indices: Column) -> Column:
        def advance_window(state: Column, pos: Column) -> Column:
            after_remove = when(
                pos >= window, update_count(state, get(char_indices, pos - window), -1)
            ).otherwise(state)
            after_add = bind(
                after_remove, lambda acc: update_count(acc, get(char_indices, pos), 1)
            )
            is_window_full = pos >= window - 1
            with_min_total = bind(
                after_add,
                lambda acc: make_state(
                    acc.counts, acc.total, least(acc.least, acc.total)
                ),
            )
            return when(is_window_full, with_min_total).otherwise(after_add)

        initial_state = make_state(
            repeat(F.char(lit(0)), len(alphabet)), term_lookup[0], term_lookup[window]
        )
        return aggregate(
            positions(size(char_indices)), initial_state, advance_window
        ).least

    min_total = bind(
        transform(split(candidate, ""), lambda char: instr(lit(alphabet), char)),
        find_min_total,
    )
    return (terms[window] - min_total) / (window * _FIXED_POINT_SCALE)


def _rule_spans(text: Column, rule: RegexRule) -> Column:
    def evaluate_matches(matches: Column) -> Column:
        groups = (
            regexp_extract_all(text, lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        return transform(
            groups,
            lambda group: _match_result(length(group) >= rule.min_length, lit(None)),
        )

    return _extract_spans(text, rule.pattern, evaluate_matches)


def _entropy_spans(
    text: Column, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    def evaluate_candidate(candidate: Column) -> Column:
        is_allowed = any_of(candidate.rlike(pattern) for pattern in allow_list)
        entropy = when(
            ~is_allowed, max_window_entropy(candidate, rule.alphabet, rule.window)
        )
        return bind(entropy, lambda bits: _match_result(bits >= rule.min_bits, bits))

    return _extract_spans(
        text, rule.pattern, lambda candidates: transform(candidates, evaluate_candidate)
    )


def _match_result(should_report: Column, entropy: Column) -> Column:
    return struct(
        should_report.alias("reported"), entropy.cast("double").alias("entropy")
    )


def _extract_spans(
    text: Column, pattern: str, evaluate_matches: Callable[[Column], Column]
) -> Column:
    """Return spans for the reported matches of `pattern`. End offsets are cumulative sums of gap and match lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: struct(
                (end - length(match)).alias("start"), end.alias("end")
            ),
        )
        reported_spans = zip_with(
            spans,
            evaluate_matches(matches),
            lambda span, result: when(
                result.reported, span.withField("entropy", result.entropy)
            ),
        )
        return when(size(matches) > 0, array_compact(reported_spans)).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), build_spans)
