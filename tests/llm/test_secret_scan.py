"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import math
import random
import re
import string
from collections import Counter

from harborspark.llm.secret_scan import CHARACTER_CLASSES, redact_secrets, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RANDOM_KEY = "q7ZP2xVb9LmT4cRw8KdY1sHn"


def collect_secret_spans(spark, texts, **options):
    rows = scan_secrets(documents(spark, enumerate(texts)), **options).collect()
    return [[tuple(span) for span in row.secrets] for row in rows]


def find_reference_spans(text):
    """Find secret spans by brute force, recomputing the entropy of each window from scratch."""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    for char_class in CHARACTER_CLASSES:
        mask = ["-"] * len(text)
        for start in range(len(text) - char_class.window + 1):
            counts = Counter(text[start : start + char_class.window])
            entropy = -sum(
                n / char_class.window * math.log2(n / char_class.window)
                for n in counts.values()
            )
            if (
                set(counts) <= set(char_class.alphabet)
                and entropy >= char_class.min_bits
            ):
                mask[start : start + char_class.window] = "x" * char_class.window
        spans += [
            (char_class.kind, *m.span()) for m in re.finditer("x+", "".join(mask))
        ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_at_length_boundaries(spark):
    texts = ["😀é API_KEY' : 'abc123'", "token=abc12", "token: token : abcdefg"]
    texts += ["AKIA" + "Z" * 16, "AKIA" + "Z" * 15, "x" + "ab" * 12, "ab" * 11 + "a"]
    assert collect_secret_spans(spark, texts) == [
        [("assign", 3, 21)],
        [],
        [],
        [("access", 0, 20)],
        [],
        [("hex", 1, 25)],
        [],
    ]


def test_sliding_window_scan_matches_brute_force(spark):
    rng = random.Random(1)
    alphabets = [
        "ab",
        "0123456789abcdef",
        string.hexdigits,
        string.ascii_letters + "0123+/",
        "AKI9Q",
    ]
    prefixes = ["", "", "", " ", "😀", "\n", "AKIA", 'Secret = "', "passwd:"]

    def generate_segment():
        return rng.choice(prefixes) + "".join(
            rng.choices(rng.choice(alphabets), k=rng.randrange(45))
        )

    texts = [
        "".join(generate_segment() for _ in range(rng.randrange(14)))
        for _ in range(200)
    ]
    assert collect_secret_spans(spark, texts, allow_list=()) == [
        find_reference_spans(text) for text in texts
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "3f2a9c1e-7b4d-4e86-a05f-d9c2b1e87a34",
        "org/docs/getting-started/quick_jump-2024",
        "AbstractSingletonProxyFactoryBeanWithQuickJump",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    assert all(collect_secret_spans(spark, false_positives, allow_list=()))
    assert not any(collect_secret_spans(spark, false_positives))
    assert collect_secret_spans(spark, [RANDOM_KEY, "token=example"]) == [
        [("entropy_mixed", 0, 24)],
        [("assign", 0, 13)],
    ]


def test_overlapping_secrets_are_redacted_once(spark):
    text = f'é token = "{"0f1e2d3c4b5a6978" * 2}" and {RANDOM_KEY} 😀 AKIA{"Z" * 16}'
    row = redact_secrets(
        documents(spark, [(1, text)]), "#", length_column="n_chars"
    ).first()
    assert (row.text, row.n_chars) == ('é #" and # 😀 #', 14)


def test_long_text_is_scanned_without_truncation(spark):
    text = " ".join(f"{generate_text(20, n)} {RANDOM_KEY}" for n in range(1500))
    (spans,) = collect_secret_spans(spark, [text])
    assert [text[start:end] for _, start, end in spans] == [RANDOM_KEY] * 1500


def test_edge_case_rows_and_empty_input_are_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    assert [row.secrets for row in scan_secrets(docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert redact_secrets(docs, length_column="n_chars").collect() == docs.collect()
    assert redact_secrets(documents(spark, [])).collect() == []
