"""Score text quality by comparing compressed sizes under dictionaries trained on good and bad text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.llm.runtime import bounded_sample, make_arrow_udf
from jobdeck.sources.scratch import materialize

_COMPRESSION_LEVEL = 3
_SEGMENT_BYTES = 32
# A dictionary only helps at the start of the input, so texts are compressed in blocks to weight all parts equally.
_BLOCK_BYTES = 512
_FOLDS = 5
_RIDGE = 1e-4
_NEWTON_STEPS = 60
# Added to the text length so that a byte saved on a very short text does not dominate its score.
_DAMPING_BYTES = 32


@dataclass(frozen=True)
class CompressionClassifier:
    """Two zstandard dictionaries and the logistic regression ``weights`` that map compressed sizes to a probability.

    The main feature is the compressed size with the bad dictionary minus that with the good one, per byte of text.
    Highly repetitive text compresses well without either dictionary, so the smaller size per byte is also a feature.
    """

    good: bytes
    bad: bytes
    weights: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        return _sigmoid(_extract_features(self.good, self.bad, texts) @ self.weights)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 32 << 20,
    dictionary_bytes: int = 112_640,
) -> CompressionClassifier:
    """Train a classifier on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Training samples at most ``max_examples`` full texts, totalling at most ``max_bytes``. Calibration uses out-of-fold
    dictionaries. Other labels, including nulls, are ignored. For duplicate ids, the lowest label and the first text in
    byte order are used. With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi"),
        max_examples,
        "doc_id",
    )
    sample = materialize(
        docs.select("doc_id", _text_bytes().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .filter(F.length("text") <= max_bytes)
    )
    sizes = (
        sample.select(
            F.xxhash64("doc_id").alias("draw"), F.length("text").alias("size")
        )
        .toArrow()
        .sort_by("draw")
    )
    selected_hashes = (
        sizes["draw"]
        .to_numpy()[np.cumsum(sizes["size"].to_numpy()) <= max_bytes]
        .tolist()
    )
    examples = (
        sample.filter(F.xxhash64("doc_id") <= max(selected_hashes, default=None))
        .toArrow()
        .sort_by("doc_id")
    )
    # Deduplicate texts to prevent leakage between folds.
    label_by_text = dict(
        zip(examples["text"].to_pylist(), examples["quality"].to_pylist())
    )
    texts = np.array(list(label_by_text), object)
    is_good = np.array(list(label_by_text.values())) == 1

    def train_dictionaries(train_mask: np.ndarray) -> list[bytes]:
        return [
            _train_dictionary(list(texts[train_mask & class_mask]), dictionary_bytes)
            for class_mask in (is_good, ~is_good)
        ]

    folds = np.arange(len(texts)) % _FOLDS
    features = np.empty((len(texts), 3))
    for fold in range(_FOLDS):
        features[folds == fold] = _extract_features(
            *train_dictionaries(folds != fold), texts[folds == fold]
        )
    return CompressionClassifier(
        *train_dictionaries(np.ones(len(texts), bool)), _calibrate(features, is_good)
    )


def score(
    docs: DataFrame, classifier: CompressionClassifier, output_column: str = "score"
) -> DataFrame:
    """Add a column with the probability that each row's full ``text`` is good, without a shuffle.

    The score depends only on the text, so duplicate rows and rows with a null id are scored like any other. A null
    text is treated as empty. An existing column named by ``output_column`` is replaced, and all others are preserved.
    Empty input returns no rows.
    """

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(classifier.probabilities(texts.to_pylist()))

    return docs.withColumn(
        output_column,
        make_arrow_udf(docs, predict_probabilities, "DOUBLE")(_text_bytes()),
    )


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the last ``size`` bytes if there is too little training data.

    Lines are deduplicated first. Otherwise boilerplate would fill the dictionary and dominate the score of every text
    that contains it.
    """
    content = b"\n".join(
        dict.fromkeys(line for text in texts for line in text.split(b"\n"))
    )
    try:
        return zstandard.train_dictionary(
            size,
            _split_blocks(content),
            k=_SEGMENT_BYTES,
            d=8,
            level=_COMPRESSION_LEVEL,
        ).as_bytes()
    except zstandard.ZstdError:
        return content[-size:]


def _extract_features(
    good_dictionary: bytes, bad_dictionary: bytes, texts: Sequence[bytes]
) -> np.ndarray:
    """Return one feature row per text: the normalised size difference, the compression ratio, and 1 for the intercept."""
    good_sizes, bad_sizes = (
        _compressed_sizes(dictionary, texts)
        for dictionary in (good_dictionary, bad_dictionary)
    )
    lengths = np.array([len(text) for text in texts]) + _DAMPING_BYTES
    difference = (bad_sizes - good_sizes) / lengths
    ratio = np.minimum(good_sizes, bad_sizes) / lengths
    return np.column_stack([difference, ratio, np.ones(len(texts))])


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    zstd_dictionary = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstd_dictionary,
        write_dict_id=False,
        write_content_size=False,
    )
    return np.array(
        [
            sum(len(compressor.compress(block)) for block in _split_blocks(text))
            for text in texts
        ]
    )


def _split_blocks(text: bytes) -> list[bytes]:
    n_blocks = len(text) // _BLOCK_BYTES + 1
    return [
        text[len(text) * i // n_blocks : len(text) * (i + 1) // n_blocks]
        for i in range(n_blocks)
    ]


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit a logistic regression to smoothed labels (Platt scaling) using damped Newton steps."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predictions = _sigmoid(features @ weights)
        hessian = (
            features.T * predictions * (1 - predictions)
        ) @ features + _RIDGE * np.eye(len(weights))
        weights += 0.5 * np.linalg.solve(
            hessian, features.T @ (targets - predictions) - _RIDGE * weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
