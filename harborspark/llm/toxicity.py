"""Score toxicity with sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., KDD 2013). Per-coordinate learning rates
let rare toxic terms be learned as quickly as common words are discounted. L1 regularization leaves
nearly all weights at exactly zero, so the model is small enough to broadcast. Weights are
non-negative, so padding toxic text with benign text cannot lower its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harborspark.llm.arrays import (
    split_balanced_batches,
    mix64,
    lengths_to_offsets,
    run_offsets,
    run_sums,
)
from harborspark.llm.expressions import text_or_empty
from harborspark.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    HASH_MULTIPLIER,
    RaggedArray,
    Words,
)

TOXICITY_THRESHOLD = 0.7
MAX_HASH_BITS = 24


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings for converting text to a sparse vector.

    Features record presence, not frequency. ``shapes`` lists the relative word positions of each
    n-gram: ``(0, 1)`` is a bigram and ``(0, 2)`` is a skip-gram that skips one word. Each word also
    produces prefix stems of the lengths in ``stem_bytes``, so the model generalizes to inflected
    forms. Unigrams and phrases each use half of the ``2 ** hash_bits`` coordinates. Unigrams have
    the value 1, while phrases have ``phrase_value`` to prevent overfitting to the many phrases that
    occur only once.
    """

    shapes: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2), (0, 3))
    stem_bytes: tuple[int, ...] = (5, 8)
    hash_bits: int = MAX_HASH_BITS
    phrase_value: float = 0.1

    def __post_init__(self):
        if not 2 <= self.hash_bits <= MAX_HASH_BITS:
            raise ValueError(f"hash_bits must be between 2 and {MAX_HASH_BITS}")

    def coordinates(
        self, texts: pa.Array, among: np.ndarray | None = None
    ) -> RaggedArray:
        """Return each text's distinct feature indices, filtered by the mask ``among`` if given."""
        words = Words(texts, WHITESPACE_AND_PUNCTUATION)
        word_hashes = words.hashes()
        stems = ((words.hashes(length), (0,)) for length in self.stem_bytes)
        text_indices, key_arrays = word_hashes.owners, []
        for term_hashes, shape in chain(
            ((word_hashes, shape) for shape in self.shapes), stems
        ):
            num_ngrams = max(len(text_indices) - shape[-1], 0)
            hashes = np.zeros(num_ngrams, np.uint64)
            for position in shape:
                hashes *= HASH_MULTIPLIER
                hashes += term_hashes.values[
                    position : position + num_ngrams
                ] + np.uint64(position)
            feature_indices = (mix64(hashes) >> np.uint64(65 - self.hash_bits)).view(
                np.int64
            )
            feature_indices += (len(shape) > 1) << (self.hash_bits - 1)
            is_valid = text_indices[:num_ngrams] == text_indices[shape[-1] :]
            if among is not None:
                is_valid &= among[feature_indices]
            key_arrays.append(
                text_indices[:num_ngrams][is_valid] << self.hash_bits
                | feature_indices[is_valid]
            )
        keys = np.sort(np.concatenate(key_arrays))
        keys = keys[run_offsets(keys)[:-1]]
        offsets = np.searchsorted(
            keys, np.arange(len(word_hashes) + 1) << self.hash_bits
        )
        return RaggedArray((keys % 2**self.hash_bits).astype(np.int32), offsets)

    def values(self, coordinates: np.ndarray) -> np.ndarray:
        """Return the value each coordinate takes when its feature is present."""
        return np.where(coordinates >> (self.hash_bits - 1), self.phrase_value, 1.0)


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-proximal hyperparameters and training sample limits.

    Labelled documents are sampled in a seeded order, up to ``max_documents`` documents and
    ``max_bytes`` of untruncated text. The per-coordinate learning rate is
    ``alpha / (beta + sqrt(sum of squared gradients))``. Toxic examples must exceed the decision
    boundary by ``toxic_margin`` in log-odds, so a rare toxic term is learned even if it only
    co-occurs with a known one. Features that contribute less than ``min_evidence`` are pruned,
    because their noise would accumulate in long, non-toxic texts.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.01
    toxic_margin: float = 6.0
    min_evidence: float = 0.5
    epochs: int = 8
    max_documents: int = 20_000
    max_bytes: int = 32 << 20
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model storing up to 2^24 non-zero ``weights`` and their ``coordinates``."""

    features: FeatureConfig
    bias: float
    coordinates: np.ndarray
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    feature_config: FeatureConfig = FeatureConfig(),
    training_config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Text is the only model input. Null labels and labels with a null or unmatched ID are ignored.
    Labels and rows are deduplicated, and conflicting labels resolve to 1. With no labels, all
    weights are zero and every score is 0.5. The sample size is bounded, so the online updates run
    in a single task.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(training_config.seed)).alias("draw")
    sampled_labels_df = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .select("doc_id", "toxic", sample_hash)
        .orderBy("draw", "doc_id")
        .limit(training_config.max_documents)
    )
    training_df = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .repartition(1)
        .sortWithinPartitions("draw", "doc_id", "text")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, targets = _sample_examples(
            batches, feature_config, training_config.max_bytes
        )
        bias, coordinates, weights = _fit_ftrl(
            _select_toxic_features(vectors, targets),
            targets,
            feature_config,
            training_config,
        )
        columns = [
            np.append(coordinates, -1).astype(np.int32),
            np.append(weights, bias),
        ]
        yield pa.record_batch(columns, ["coordinate", "weight"])

    weights_table = training_df.mapInArrow(
        fit, "coordinate int, weight double"
    ).toArrow()
    coordinates, weights = (column.to_numpy() for column in weights_table.columns)
    is_bias = coordinates < 0
    bias = float(weights[is_bias].sum())
    return ToxicityModel(feature_config, bias, coordinates[~is_bias], weights[~is_bias])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Null or empty text has no features, so its score depends only on the bias. Identical texts get
    identical scores. No shuffle is required.
    """
    scored_df = docs.withColumn("score", _build_score_column(docs.sparkSession, model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts as toxic, leaving the rest unchanged."""
    return docs.where(_build_score_column(docs.sparkSession, model) < threshold)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    feature_config, bias = model.features, model.bias
    scaled_weights = model.weights * feature_config.values(model.coordinates)
    broadcast_weights = spark.sparkContext.broadcast(
        (model.coordinates, scaled_weights)
    )

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coordinates, contributions = broadcast_weights.value
        has_weight = np.zeros(2**feature_config.hash_bits, bool)
        has_weight[coordinates] = True
        for batch in batches:
            for texts in split_balanced_batches(batch):
                active_features = feature_config.coordinates(texts, among=has_weight)
                weight_indices = np.searchsorted(coordinates, active_features.values)
                yield pa.array(
                    _sigmoid(
                        bias
                        + run_sums(
                            contributions[weight_indices], active_features.offsets
                        )
                    )
                )

    return toxicity("text")


def _sample_examples(
    batches: Iterator[pa.RecordBatch], feature_config: FeatureConfig, byte_budget: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return feature vectors and labels for the distinct examples that fit in ``byte_budget``.

    The input must be sorted so that duplicates are adjacent.
    """
    vectors, targets, prev_example = (
        [feature_config.coordinates(pa.array([], pa.string()))],
        [],
        None,
    )
    for batch in batches:
        texts = []
        for example in zip(batch["doc_id"], batch["text"], batch["toxic"]):
            _, text, label = example
            if example != prev_example and text.as_buffer().size <= byte_budget:
                byte_budget -= text.as_buffer().size
                texts.append(text)
                targets.append(label.as_py())
            prev_example = example
        vectors += map(
            feature_config.coordinates,
            split_balanced_batches(pa.array(texts, batch["text"].type)),
        )
    offsets = lengths_to_offsets(np.concatenate([chunk.lengths for chunk in vectors]))
    return RaggedArray(
        np.concatenate([chunk.values for chunk in vectors]), offsets
    ), np.array(targets)


def _select_toxic_features(vectors: RaggedArray, targets: np.ndarray) -> RaggedArray:
    """Keep only the features that occur in more toxic than non-toxic examples.

    Otherwise, benign words could gain weight from examples whose toxic terms are not yet learned.
    """
    net_toxic_counts = np.zeros(2**MAX_HASH_BITS, np.int32)
    for example_index, is_toxic in enumerate(targets):
        net_toxic_counts[vectors[example_index]] += 1 if is_toxic else -1
    selected_indices = np.flatnonzero((net_toxic_counts > 0)[vectors.values])
    return RaggedArray(
        vectors.values[selected_indices],
        np.searchsorted(selected_indices, vectors.offsets),
    )


def _fit_ftrl(
    vectors: RaggedArray,
    targets: np.ndarray,
    feature_config: FeatureConfig,
    training_config: TrainingConfig,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run FTRL-proximal one example at a time and return the bias, coordinates and weights.

    As in the paper, ``z`` accumulates adjusted gradients and ``n`` squared gradients. The bias has
    its own learning rate and is not regularized.
    """
    z_accum, n_accum = np.zeros((2, 2**feature_config.hash_bits), np.float32)
    bias = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    bias_n = 0.0

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.maximum(-z - training_config.l1, 0)
        return thresholded / (
            (training_config.beta + np.sqrt(n)) / training_config.alpha
            + training_config.l2
        )

    rng = np.random.default_rng(training_config.seed)
    for _ in range(training_config.epochs):
        for example_index in rng.permutation(len(vectors)):
            feature_indices = vectors[example_index]
            values, z, n = (
                feature_config.values(feature_indices),
                z_accum[feature_indices],
                n_accum[feature_indices],
            )
            weights = compute_weights(z, n)
            margin = training_config.toxic_margin * targets[example_index]
            error = _sigmoid(bias + weights @ values - margin) - targets[example_index]
            gradient = error * values
            n_accum[feature_indices] = new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / training_config.alpha
            z_accum[feature_indices] = z + gradient - sigma * weights
            bias_n += error**2
            bias -= (
                training_config.alpha * error / (training_config.beta + np.sqrt(bias_n))
            )

    coordinates = np.flatnonzero(-z_accum > training_config.l1)
    weights = compute_weights(z_accum[coordinates], n_accum[coordinates]).astype(float)
    keep_mask = (
        weights * feature_config.values(coordinates) >= training_config.min_evidence
    )
    return bias, coordinates[keep_mask], weights[keep_mask]


def _sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)
