from statistics import mean

import pytest
from pyspark.sql import functions as F

from harborspark.llm.fingerprints import (
    MinHash,
    fingerprint_to_hex,
    fingerprint_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    build_shingles,
    with_conflicting_columns,
)


def estimate_similarities(spark, pairs, minhash=MinHash()):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = pairs_df.select(
        *(minhash.fingerprint(F.col(name)).alias(name) for name in pairs_df.columns)
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            minhash.likeness(fingerprints_df.one, fingerprints_df.other)
        ).collect()
    ]


def jaccard(left, right):
    left = build_shingles(left)
    right = build_shingles(right)
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    ("minhash", "words", "edits"),
    [
        (MinHash(), 600, 30),
        (MinHash(), 16, 1),
        (MinHash(bins=256, bits=1), 300, 20),
        (MinHash(bins=256, bits=2), 300, 300),
        (MinHash(bins=64, bits=32), 100, 3),
    ],
)
def test_similarity_estimate_is_unbiased_with_empty_bins_and_few_bits(
    spark, minhash, words, edits
):
    pairs = [
        (
            generate_text(words, n),
            replace_random_words(generate_text(words, n), edits, n),
        )
        for n in range(100)
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, pairs, minhash), pairs)
    ]
    assert abs(mean(errors)) < 0.025
    assert mean(map(abs, errors)) < 0.06


def test_distinct_short_texts_have_low_similarity(spark):
    assert (
        max(estimate_similarities(spark, [(f"a{n}", f"b{n}") for n in range(600)]))
        < 0.1
    )


def test_long_texts_are_fingerprinted_without_truncation(spark):
    prefix = generate_text(30_000, "start")
    (similarity,) = estimate_similarities(
        spark,
        [
            (
                f"{prefix} {generate_text(30_000, 1)}",
                f"{prefix} {generate_text(30_000, 2)}",
            )
        ],
    )
    assert similarity == pytest.approx(1 / 3, abs=0.13)


def test_edge_case_rows_have_fixed_length_fingerprints(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (20, "one two three")])
    )
    rows = (
        fingerprint_documents(docs)
        .select("text", fingerprint_to_hex(F.col("fingerprint")))
        .collect()
    )
    hex_by_text = dict(rows)
    assert all(
        len(hex_digits) == 256 and hex_digits == hex_by_text[text]
        for text, hex_digits in rows
    )
    assert hex_by_text[None] == hex_by_text[""] != hex_by_text["one"]
    assert hex_by_text["One  two\nTHREE"] == hex_by_text["one two three"]
    assert fingerprint_documents(documents(spark, [])).collect() == []
