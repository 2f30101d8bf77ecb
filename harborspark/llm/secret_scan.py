"""Detect and redact credentials in text using only built-in Spark functions.

Regular expressions match secrets with a known format. Other secrets are detected by sliding a
window over every long run of characters from one class and reporting the spans with high Shannon
entropy. Entropy is updated incrementally from the characters entering and leaving the window.
"""

import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborspark.llm.expressions import indices, let, prefix_scan, text_or_empty
from harborspark.llm.steps import unique_column_name

PLACEHOLDER = "[REDACTED]"
# Sums of count * log2(count) use fixed-point integers so rounding errors do not accumulate.
FIXED_POINT_SCALE = 2**32


@dataclass(frozen=True)
class SecretPattern:
    """A regex detection rule.

    Reports the leftmost, non-overlapping matches of ``pattern`` whose capture ``group`` has at
    least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy detection rule.

    Reports any ``window`` consecutive characters from ``alphabet`` with at least ``min_bits`` of
    entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# A random 20-character string has about 3.3 bits of entropy per character in hex and 4.0 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.8
    ),
)
# Known high-entropy false positives. A candidate is skipped if it contains a match for any of them.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",  # numbers, dates and telephone numbers
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^(?!.*[A-Z]{2})[A-Za-z]+$",  # words and camel-case names
    r"^[A-Z_-]+$",  # uppercase words
    r"^(?=.*[/_-])(?!.*[a-z0-9][A-Z])(?!.*[0-9][a-z]+[0-9])",  # paths, slugs and snake-case names
    r"^[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]+$",  # bank account numbers
    r"^sha(256|384|512)-",  # integrity hashes
    r"(?i)example|placeholder|abcdefgh|0123456789",  # documentation samples and alphabets
)


def find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in ``text`` as an array of (``kind``, ``start``, ``end``) structs.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are sorted by start, then by
    rule order. Spans of different kinds may overlap. The allow-list applies only to entropy-based
    findings.
    """
    findings = [(rule.kind, _find_pattern_spans(text, rule)) for rule in patterns]
    findings += [
        (rule.kind, _find_high_entropy_spans(text, rule, allow_list))
        for rule in char_classes
    ]

    def tag_spans(rank: int, kind: str, spans: Column) -> Column:
        rank_col = F.lit(rank).alias("rank")
        kind_col = F.lit(kind).alias("kind")
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), rank_col, s["end"].alias("end"), kind_col
            ),
        )

    sorted_spans = F.sort_array(
        F.concat(*(tag_spans(rank, *finding) for rank, finding in enumerate(findings)))
    )
    fields = ("kind", "start", "end")
    return F.transform(
        sorted_spans,
        lambda span: F.struct(*(span[name].alias(name) for name in fields)),
    )


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Add a ``secrets`` column with the result of :func:`find_secret_spans` for each text.

    Null or empty text has no secrets. Rows are scanned independently, including duplicates, so no
    shuffle is required.
    """
    return docs.withColumn(
        "secrets", find_secret_spans(text_or_empty(), allow_list=allow_list)
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    allow_list: Sequence[str] = ALLOW_LIST,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    No rows are dropped. Null text and text without secrets are unchanged. If ``length_column`` is
    given, it is updated to the new character count for rows whose text changed.
    """
    text = F.col("text")

    def redact_spans(spans: Column) -> Column:
        def rebuild_text(running_max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                prev_end = F.coalesce(F.get(running_max_ends, i - 1), F.lit(0))
                prefix = F.substr(text, prev_end + 1, span["start"] - prev_end)
                return F.when(
                    span["start"] >= prev_end, F.concat(prefix, F.lit(placeholder))
                )

            suffix = F.substr(text, F.element_at(running_max_ends, -1) + 1)
            return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

        redacted_text = let(prefix_scan(spans["end"], F.greatest), rebuild_text)
        return F.when(F.size(spans) > 0, redacted_text).otherwise(text)

    redacted_col = unique_column_name(docs, "clean")
    redacted_df = docs.withColumn(
        redacted_col,
        let(find_secret_spans(text_or_empty(), allow_list=allow_list), redact_spans),
    )
    if length_column:
        length = F.when(F.col(redacted_col) != text, F.length(redacted_col)).otherwise(
            F.col(length_column)
        )
        redacted_df = redacted_df.withColumn(length_column, length)
    return redacted_df.withColumn("text", F.col(redacted_col)).drop(redacted_col)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the regex matches as (``start``, ``end``, ``match``) structs.

    Offsets are derived from the cumulative lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            return F.transform(
                matches,
                lambda m, i: _span(ends[i] - F.length(m), ends[i]).withField(
                    "match", m
                ),
            )

        lengths = F.zip_with(
            F.split(text, pattern), matches, lambda gap, m: F.length(gap) + F.length(m)
        )
        return let(
            F.when(F.size(matches) > 0, prefix_scan(lengths, operator.add)), build_spans
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    def meets_min_length(span: Column) -> Column:
        value = F.regexp_extract(span["match"], rule.pattern, rule.group)
        return F.length(value) >= rule.min_length

    matches = _find_matches(text, rule.pattern)
    return F.filter(matches, meets_min_length) if rule.min_length else matches


def _find_high_entropy_spans(
    text: Column, rule: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def scan_candidate(candidate: Column) -> Column:
        chars = F.split(candidate["match"], "")
        codes = F.transform(
            chars, lambda char: F.position(char, F.lit(rule.alphabet)) - 1
        )
        return let(
            codes,
            lambda bound_codes: _scan_entropy_windows(
                bound_codes, candidate["start"], rule
            ),
        )

    candidates = _find_matches(text, f"[{re.escape(rule.alphabet)}]{{{rule.window},}}")
    if allow_list:
        allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate["match"].rlike(allow_regex)
        )
    return F.flatten(F.transform(candidates, scan_candidate))


def _scan_entropy_windows(
    codes: Column, offset: Column, rule: CharacterClass
) -> Column:
    """Return the merged spans of high-entropy windows in a candidate starting at ``offset``.

    A window's entropy is ``log2(window) - mass / window``, where ``mass`` is the sum of
    ``count * log2(count)`` over its distinct characters.
    """
    window = rule.window
    mass_by_count = [
        round(FIXED_POINT_SCALE * n * math.log2(max(n, 1))) for n in range(window + 1)
    ]
    deltas = F.array(
        *(F.lit(curr - prev).cast("long") for prev, curr in pairwise(mass_by_count))
    )
    max_mass = round(FIXED_POINT_SCALE * window * (math.log2(window) - rule.min_bits))

    def build_state(
        counts: Column, mass: Column, closed_spans: Column, last_span: Column
    ) -> Column:
        fields = {
            "counts": counts,
            "mass": mass,
            "closed": closed_spans,
            "last": last_span,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def slide_window(acc: Column, i: Column) -> Column:
        counts = acc["counts"]
        closed_spans = acc["closed"]
        last_span = acc["last"]
        incoming = codes[i]
        outgoing = F.coalesce(F.get(codes, i - window), F.lit(-1))
        new_counts = F.transform(
            counts,
            lambda n, code: n
            + (code == incoming).cast("int")
            - (code == outgoing).cast("int"),
        )
        mass_delta = deltas[counts[incoming]] - F.when(
            outgoing >= 0, deltas[counts[outgoing] - 1]
        ).otherwise(0)
        start = offset + i + 1 - window
        end = offset + i + 1

        def update_state(mass: Column) -> Column:
            is_high_entropy = (i >= window - 1) & (mass <= max_mass)
            starts_span = is_high_entropy & (start > last_span["end"])
            new_span = F.when(starts_span, _span(start, end)).when(
                is_high_entropy, _span(last_span["start"], end)
            )
            new_closed_spans = F.when(
                starts_span, F.concat(closed_spans, F.array(last_span))
            ).otherwise(closed_spans)
            return build_state(
                new_counts, mass, new_closed_spans, new_span.otherwise(last_span)
            )

        return let(
            acc["mass"] + F.when(incoming != outgoing, mass_delta).otherwise(0),
            update_state,
        )

    def finalize_spans(acc: Column) -> Column:
        return F.filter(
            F.concat(acc["closed"], F.array(acc["last"])), lambda s: s["end"] > 0
        )

    initial_state = build_state(
        F.array_repeat(F.lit(0), len(rule.alphabet)),
        F.lit(0).cast("long"),
        F.array().cast("array<struct<start: int, end: int>>"),
        _span(F.lit(-1), F.lit(-1)),
    )
    return F.aggregate(
        indices(F.size(codes)), initial_state, slide_window, finalize_spans
    )
