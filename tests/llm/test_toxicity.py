import math
import random

import numpy as np
import pyarrow as pa
import pytest

from harborspark.llm.toxicity import (
    FeatureConfig,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Nonsense words used as synthetic insults.
INSULTS = ["grobnak", "zibbler", "worfle", "snurgle"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(80, seed).split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(80), insult.title() + "!")
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        (
            (n, generate_text(80, n) if n % 5 else generate_toxic_text(n))
            for n in range(600)
        ),
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_toxicity_model(
        corpus, create_labels_df(spark, ((n, int(n % 5 == 0)) for n in range(400)))
    )


def test_sparse_model_classifies_held_out_documents_correctly(corpus, model):
    scored = score_toxicity(corpus.where("doc_id >= 400"), model).collect()
    assert all(row.predicted == (row.doc_id % 5 == 0) for row in scored)
    assert 0 < len(model.weights) < 200 and model.weights.min() > 0


def test_detects_insults_at_end_of_long_text_and_in_inflected_forms(spark, model):
    rows = [
        (1, generate_text(50_000, 0) + " grobnak zibbler"),
        (2, "grobnaks, snurgles, worfled, zibblers"),
    ]
    assert [
        row.predicted for row in score_toxicity(documents(spark, rows), model).collect()
    ] == [1, 1]


def test_long_clean_text_has_low_score(spark, model):
    assert (
        score_toxicity(documents(spark, [(1, generate_text(200_000, 0))]), model)
        .first()
        .score
        < 0.1
    )


def test_skip_grams_separate_classes_that_unigrams_cannot(spark):
    rows = [(n, f"red w{n} fox" if n % 2 else f"fox w{n} red") for n in range(240)]
    docs = documents(spark, rows)
    labels_df = create_labels_df(spark, ((n, n % 2) for n in range(200)))
    model = train_toxicity_model(docs, labels_df, FeatureConfig(phrase_value=1.0))
    assert all(
        row.predicted == row.doc_id % 2 for row in score_toxicity(docs, model).collect()
    )


def test_single_update_matches_ftrl_proximal_formula(spark):
    feature_config = FeatureConfig(shapes=((0,),), stem_bytes=())
    training_config = TrainingConfig(
        alpha=0.5,
        beta=1.0,
        l1=0.1,
        l2=0.2,
        toxic_margin=0.0,
        min_evidence=0.0,
        epochs=1,
    )
    model = train_toxicity_model(
        documents(spark, [(1, "a a")]),
        create_labels_df(spark, [(1, 1)]),
        feature_config,
        training_config,
    )
    # The bias is initialized to the log-odds of 2:1, so the gradient is -1/3.
    assert model.weights == pytest.approx([(1 / 3 - 0.1) / ((1 + 1 / 3) / 0.5 + 0.2)])
    assert model.bias == pytest.approx(math.log(2) + 0.5 * (1 / 3) / (1 + 1 / 3))


def test_features_do_not_cross_document_boundaries():
    texts = ["a b c d", None, "e", "f g, h"]
    feature_config = FeatureConfig()
    batch_features = feature_config.coordinates(pa.array(texts))
    for index, text in enumerate(texts):
        assert np.array_equal(
            batch_features[index],
            feature_config.coordinates(pa.array([text], pa.string()))[0],
        )


def test_model_is_unaffected_by_duplicates_invalid_labels_and_partitioning(
    spark, corpus, model
):
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    noisy_labels_df = create_labels_df(
        spark, [*labels, *labels[:50], (0, 0), (None, 1), (401, None), (9999, 1)]
    )
    retrained = train_toxicity_model(
        with_conflicting_columns(corpus.union(corpus.where("doc_id < 40"))).repartition(
            5
        ),
        noisy_labels_df,
    )
    assert (retrained.bias, list(retrained.weights)) == (
        model.bias,
        list(model.weights),
    )


def test_edge_case_rows_are_scored_and_kept(spark, model):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert (
        scored[0].score
        == scored[1].score
        == pytest.approx(1 / (1 + math.exp(-model.bias)))
    )
    assert drop_toxic(docs, model).collect() == docs.collect()


def test_model_trained_on_empty_input_predicts_non_toxic(spark, corpus):
    empty_model = train_toxicity_model(
        documents(spark, []), create_labels_df(spark, [])
    )
    assert {
        (row.score, row.predicted)
        for row in score_toxicity(corpus, empty_model).collect()
    } == {(0.5, 0)}
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
