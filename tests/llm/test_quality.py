import math
from collections import Counter, defaultdict

import pytest

from harborspark.llm.kneser_ney import estimate_discounts, train_language_model
from harborspark.llm.perplexity import compute_perplexities
from harborspark.llm.quality import classify_quality, compute_language_thresholds
from harborspark.llm.trigrams import WORD_CLASSES
from tests.llm.corpora import (
    VOCABULARY,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

# A small vocabulary avoids hash collisions between words, so the model can be compared exactly.
KNOWN_WORDS = set(VOCABULARY[:500])
TRUSTED_TEXTS = [
    " ".join(word for word in generate_text(60, n).split() if word in KNOWN_WORDS)
    for n in range(120)
]
TRUSTED_TEXTS += [*TRUSTED_TEXTS[:20], *TRUSTED_TEXTS[:8], *TRUSTED_TEXTS[:3], "", None]


def extract_trigrams(text):
    words = [None, None, *split_words(text), None]
    return list(zip(words, words[1:], words[2:])) if split_words(text) else []


class ReferenceLanguageModel:
    """Dictionary-based reference implementation of the textbook modified Kneser-Ney recursion."""

    def __init__(self, texts):
        self.orders, counts = {}, Counter(
            ngram for text in texts for ngram in extract_trigrams(text)
        )
        for order in (3, 2, 1):
            counts_of_counts, counts_by_context = Counter(counts.values()), defaultdict(
                dict
            )
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
            self.orders[order] = counts_by_context, estimate_discounts(
                [counts_of_counts[k] for k in (1, 2, 3, 4)]
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / WORD_CLASSES
        (counts_by_context, discounts), backoff_prob = self.orders[
            len(ngram)
        ], self.probability(ngram[1:])
        if not (word_counts := counts_by_context.get(ngram[:-1])):
            return backoff_prob
        count = word_counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in word_counts.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            word_counts.values()
        )

    def perplexity(self, text):
        log_probs = [
            math.log(self.probability(ngram)) for ngram in extract_trigrams(text)
        ]
        return math.exp(-sum(log_probs) / len(log_probs))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(documents(spark, enumerate(TRUSTED_TEXTS))),
        block_bytes=3_000,
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0, 0.5, 1.4, 2.0])
    assert estimate_discounts([5, 0, 0, None]) == pytest.approx([0, 0.5, 1.0, 1.5])


@pytest.mark.parametrize("options", [{}, {"passes": 3, "block_bytes": 400}])
def test_sharded_perplexities_match_reference_model(spark, model, options):
    texts = [
        *TRUSTED_TEXTS[:30],
        *(" ".join(reversed(text.split())) for text in TRUSTED_TEXTS[:30]),
        "never seen",
        "KAKA",
    ]
    scored = sorted(
        compute_perplexities(
            documents(spark, enumerate(texts)), model, **options
        ).collect()
    )
    reference_model = ReferenceLanguageModel(TRUSTED_TEXTS)
    assert [row.n_words for row in scored] == [len(text.split()) for text in texts]
    assert [row.perplexity for row in scored] == pytest.approx(
        list(map(reference_model.perplexity, texts)), rel=1e-5
    )


def test_drops_low_quality_text_and_keeps_unseen_prose(spark, model):
    # The low-quality text is synthetic test data.
    texts = [
        generate_text(80, ("new", n)).replace(" ", " " if n % 10 else "$$$ ")
        for n in range(100)
    ]
    classified_df = classify_quality(
        documents(spark, ((n, t, "en") for n, t in enumerate(texts))), model
    )
    assert {row.doc_id for row in classified_df.collect() if not row.kept} == set(
        range(0, 100, 10)
    )


def test_thresholds_are_per_language_and_do_not_split_ties(spark):
    rows = (
        [("en", float(n)) for n in range(1, 11)]
        + [(None, 500.0)] * 9
        + [(None, 900.0), ("fr", None)]
    )
    scored_df = spark.createDataFrame(rows, "lang string, perplexity double")
    assert dict(compute_language_thresholds(scored_df, 0.7).collect()) == {
        "en": 7.0,
        None: 500.0,
    }


def test_all_edge_case_rows_are_classified(spark, model):
    classified = classify_quality(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model, 1.0
    ).collect()
    expected = Counter(
        (doc_id, len(split_words(text)), bool(split_words(text)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, row.n_words, row.kept) for row in classified) == expected
    )
    assert all((row.perplexity is None) == (row.n_words == 0) for row in classified)


def test_empty_training_set_gives_uniform_model_and_empty_input_returns_no_rows(spark):
    uniform_model = train_language_model(documents(spark, []))
    scored = compute_perplexities(
        documents(spark, [(1, "any text")]), uniform_model
    ).first()
    assert scored.perplexity == pytest.approx(WORD_CLASSES, rel=1e-5)
    assert classify_quality(documents(spark, []), uniform_model).collect() == []
