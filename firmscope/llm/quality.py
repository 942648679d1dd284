"""Text quality classifier: a linear support vector machine on Naive Bayes features (NBSVM).

Following Wang and Manning (2012), each text is represented by binary hashed n-gram features, scaled
by their log-count ratio between high-quality and low-quality texts. The hinge loss is minimized by
dual coordinate descent (Hsieh et al., 2008), and Platt scaling converts the margin to a
probability.

The features are token unigrams and bigrams, where a token is a word or a run of punctuation, plus
4-grams of token shapes. Shapes let patterns such as all caps or repetition generalize across words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from firmscope.llm import arrays

# Byte classes: 0 = whitespace or control character, 1 = word, 2 = punctuation.
_BYTE_CLASSES = np.where(arrays.WORD_BYTES, 1, 2 * (np.arange(256) > ord(" "))).astype(
    np.uint8
)
# Shape classes extend the byte classes with 3 = digit and 4 = uppercase letter.
_BYTE_SHAPES = _BYTE_CLASSES.astype(np.uint64)
_BYTE_SHAPES[ord("0") : ord("9") + 1], _BYTE_SHAPES[ord("A") : ord("Z") + 1] = 3, 4

# Labeled texts are split into this many folds, and one is held out to calibrate the margins.
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Fitted NBSVM with a log-count ratio and a calibrated weight for each hashed n-gram."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text of any length is high quality.

        Identical texts get the same score. Null and empty texts have no n-grams, so their score
        depends only on the intercept.
        """

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            chunks = _iter_ngram_features(texts, len(self.ratios))
            return pa.array(
                np.concatenate([[], *(self._probabilities(*chunk) for chunk in chunks)])
            )

        return quality(text)

    def _probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        contributions = (
            _normalize_features(features, offsets, self.ratios) * self.weights[features]
        )
        margins = np.bincount(
            arrays.offsets_to_segment_ids(offsets), contributions, len(offsets) - 1
        )
        return _sigmoid(margins + self.intercept)


def fit_quality_model(
    examples: DataFrame,
    dimensions: int = 1 << 18,
    cost: float = 1.0,
    sample_rows: int = 20_000,
    sample_bytes: int = 40_000_000,
) -> QualityModel:
    """Fit the classifier on `text` and `label` (1 for high quality, 0 for low quality).

    Log-count ratios are computed over all examples except the 20% calibration holdout. The SVM and
    the calibration use a sample of at most `sample_rows` distinct examples and `sample_bytes` of
    text. `cost` is the SVM's C parameter, which trades off hinge loss against regularization.

    Rows with a null label are ignored, null text is treated as empty, and other columns are not
    read. A text with both labels counts toward both classes. With no examples, every score is 0.5.
    """
    arrays.use_small_batches(examples.sparkSession)
    examples = examples.filter(col("label").isNotNull()).select(
        "text", (col("label") == 1).alias("good"), xxhash64("text").alias("draw")
    )
    examples = examples.withColumn("calibrates", pmod("draw", _CALIBRATION_FOLDS) == 0)
    ratios = _log_count_ratios(examples.filter(~col("calibrates")), dimensions)

    sample = _sample_features(examples, dimensions, sample_rows, sample_bytes)
    vectors = [
        (row, _normalize_features(row, np.array([0, len(row)]), ratios))
        for row in sample["features"]
    ]
    labels = np.where(sample["good"], 1.0, -1.0)
    is_calibration = sample["calibrates"]
    train_indices = np.flatnonzero(~is_calibration)
    weights, bias = dual_coordinate_descent(
        [vectors[i] for i in train_indices], labels[train_indices], dimensions, cost
    )

    margins = np.array(
        [weights[features] @ values + bias for features, values in vectors]
    )
    if len(set(labels[is_calibration])) == 2:
        margins = margins[is_calibration]
        labels = labels[is_calibration]
    slope, intercept = _platt_scaling(margins, labels > 0)
    return QualityModel(
        ratios, (slope * weights).astype(np.float32), slope * bias + intercept
    )


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    dimensions: int,
    cost: float,
    tolerance: float = 0.01,
    max_epochs: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias that minimize half their squared L2 norm plus `cost` times hinge loss.

    Each sparse vector is a pair of feature indices and values, and each label is +1 or -1. Each
    step solves the dual problem exactly for one example's Lagrange multiplier and updates the
    weights along that example's vector.
    """
    weights = np.zeros(dimensions)
    bias = 0.0
    alphas = np.zeros(len(vectors))
    hessian_diag = [values @ values + 1 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(vectors)):
            features, values = vectors[i]
            gradient = labels[i] * (weights[features] @ values + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0), cost)
            if step := labels[i] * (new_alpha - alphas[i]):
                alphas[i] = new_alpha
                weights[features] += step * values
                bias += step
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights, bias


def _iter_ngram_features(
    texts: pa.Array, dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct n-gram feature indices and their offsets, one chunk at a time."""
    for data, byte_offsets in arrays.iter_text_chunks(texts):
        starts, ends = arrays.token_spans(_BYTE_CLASSES[data])
        offsets = np.searchsorted(starts, byte_offsets)
        tokens = arrays.span_hashes(data, starts, ends)
        text_ids = arrays.offsets_to_segment_ids(offsets)
        is_repeat = np.zeros(len(tokens), bool)
        for lag in (1, 2):
            is_repeat[lag:] |= (tokens[lag:] == tokens[:-lag]) & (
                text_ids[lag:] == text_ids[:-lag]
            )
        shapes = (
            _BYTE_SHAPES[data[starts]] << 4
            | _BYTE_SHAPES[data[ends - 1]] << 1
            | is_repeat
        )

        keys = []
        for sequence, n in ((tokens, 1), (tokens, 2), (shapes, 4)):
            hashes, ngram_offsets = arrays.ngram_hashes(sequence, offsets, n)
            features = ((hashes >> 32) * dimensions >> 32).view(np.int64)
            keys.append(arrays.offsets_to_segment_ids(ngram_offsets) << 32 | features)
        keys = np.sort(np.concatenate(keys))
        keys = keys[arrays.first_occurrence_mask(keys)]
        yield keys.astype(np.int32), np.searchsorted(
            keys, np.arange(len(offsets)) << 32
        )


def _normalize_features(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return the log-count ratios of each text's n-grams, L2-normalized per text."""
    values = ratios[features]
    text_ids = arrays.offsets_to_segment_ids(offsets)
    norms = np.sqrt(np.bincount(text_ids, values**2, len(offsets) - 1)).astype(
        np.float32
    )
    return values / np.maximum(norms, 1e-12)[text_ids]


def _log_count_ratios(examples: DataFrame, dimensions: int) -> np.ndarray:
    totals = (
        examples.select("text", "good")
        .mapInArrow(
            partial(_count_partition, dimensions), "feature long, bad long, good long"
        )
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    smoothed = np.ones((2, dimensions))
    smoothed[:, totals["feature"].to_numpy()] += [
        totals[c].to_numpy() for c in ("bad", "good")
    ]
    neg_probs, pos_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    return np.log(pos_probs / neg_probs).astype(np.float32)


def _count_partition(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, dimensions), np.int64)
    for batch in batches:
        labels = batch["good"].to_numpy(zero_copy_only=False)
        for label in (0, 1):
            for features, _ in _iter_ngram_features(
                batch["text"].filter(labels == label), dimensions
            ):
                np.add.at(counts[label], features, 1)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "bad": counts[0, seen], "good": counts[1, seen]}
    )


def _sample_features(
    examples: DataFrame, dimensions: int, max_rows: int, max_bytes: int
) -> dict[str, np.ndarray]:
    """Sample the examples with the lowest text hashes and collect their features.

    A text has at most `dimensions` features, so its size toward `max_bytes` is capped there.
    """
    size = least(coalesce(octet_length("text"), lit(0)), lit(dimensions)).alias("size")
    candidates = (
        examples.select("draw", "good", size)
        .distinct()
        .orderBy("draw", "good")
        .limit(max_rows)
    )
    candidates = candidates.toArrow()
    hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_bytes
    ]
    in_sample = col("draw") <= int(hashes[-1]) if len(hashes) else lit(False)

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        chunks = _iter_ngram_features(texts, dimensions)
        return pa.concat_arrays(
            pa.ListArray.from_arrays(offsets, features) for features, offsets in chunks
        )

    sample = (
        examples.filter(in_sample)
        .dropDuplicates(["draw", "good"])
        .select(
            "draw", "good", "calibrates", extract_features("text").alias("features")
        )
        .toArrow()
        .sort_by([("draw", "ascending"), ("good", "ascending")])
        .slice(0, len(hashes))
    )
    return {name: sample[name].to_numpy() for name in sample.column_names}


def _platt_scaling(margins: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept of the calibration sigmoid, weakly regularized toward 1 and 0."""
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    targets = np.where(is_positive, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    reg_param = 0.1
    # Use an upper bound on the Hessian so that a step never overshoots.
    inv_hessian_bound = np.linalg.inv(inputs @ inputs.T / 4 + reg_param * np.eye(2))
    params = prior
    for _ in range(1000):
        errors = _sigmoid(params @ inputs) - targets
        params = params - inv_hessian_bound @ (
            inputs @ errors + reg_param * (params - prior)
        )
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
