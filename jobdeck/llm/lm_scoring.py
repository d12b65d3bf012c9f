"""Score texts with a recurrent language model trained on the corpus itself.

The most frequent words each get a dedicated model unit. Every other word is hashed by prefix to a shared unit, and
receives a fraction of that unit's probability proportional to its smoothed count. This keeps the model small while
giving every word in the corpus its own probability. Out-of-vocabulary words are treated as having a count of zero.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobdeck.llm import arrays
from jobdeck.llm.gru import END, Gru, Trainer
from jobdeck.llm.runtime import Batches, write_scratch_table, map_batches, work_tables
from jobdeck.llm.texts import Words, documents, mix64
from jobdeck.operators.skew import spread_join

SMOOTHING = 0.1

_CLASSES = 32
_UNITS = _CLASSES * _CLASSES
# Number of shared units, which take the highest unit ids. A token key stores its shared unit index in its low bits.
_SHARED_UNITS = 512
_FIRST_SHARED = _UNITS - _SHARED_UNITS
_END_KEY = 0
_UNUSED_MASS = 1e-6

_UNIT = np.dtype("<u2")
_SLICE_BYTES = 8 << 20
_SUMMING_TASKS = 16

_ENCODED_SCHEMA = """
    doc_id BIGINT, phase INT, units BINARY, n_tokens BIGINT, log_counts DOUBLE, log_masses DOUBLE, rare ARRAY<BIGINT>"""


@dataclass(frozen=True)
class _Vocabulary:
    """Keys, counts and units of the tokens that occur at least ``min_count`` times, plus corpus totals."""

    keys: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    min_count: int
    masses: np.ndarray
    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame,
    is_training: Column,
    hidden_size: int = 16,
    window: int = 16,
    phases: int = 5,
    learning_rate: float = 0.02,
    broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Train on the documents matching ``is_training``, then score every document.

    Tokens are 64-bit fingerprints of the ASCII-lowercased words, plus one end token per text. Counts for at most
    ``broadcast_words`` words are broadcast and the rest are joined. Training runs for one epoch, split into ``phases``
    of doubling size, and the per-task models are averaged after each phase. Backpropagation is truncated to ``window``
    tokens. The model therefore depends slightly on the input partitioning; the counts do not.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and two log10
    probabilities of each row's full text: ``base_score`` from smoothed counts alone, and ``score`` from the model.
    A null or empty text contains only the end token. Duplicate rows are each trained on and scored. Rows with a null
    id are dropped, other columns are ignored, and empty input returns no rows.
    """
    # Half of the documents fall into the last phase, a quarter into the one before, and so on.
    phase = F.ceil(
        F.log2(F.pmod(F.xxhash64("doc_id"), F.lit(1 << (phases - 1))) + 0.75)
    ).cast("int")
    texts = documents(
        docs, F.when(is_training, phase).otherwise(-1).alias("phase")
    ).drop("text_hash")
    with work_tables(docs.sparkSession, "lm-scoring") as store:
        partial_counts = map_batches(
            texts.where("phase >= 0").select("text"), _count, "key BIGINT, count BIGINT"
        )
        counts = store(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))
        vocabulary = _build_vocabulary(counts, broadcast_words)
        encode = partial(
            _encode, vocabulary=docs.sparkSession.sparkContext.broadcast(vocabulary)
        )
        with_row_ids = map_batches(texts, encode, _ENCODED_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
        encoded = store(with_row_ids, partition_by=["phase"])

        model, updates = Gru.starting_from(vocabulary.masses, hidden_size), 0.0
        for phase_index in range(phases):
            model, updates = _train(
                encoded.where(F.col("phase") == phase_index),
                model,
                window,
                learning_rate,
                updates,
            )

        predict = partial(_predict, model=model, window=window)
        predictions = map_batches(
            encoded.select("row", "units"), predict, "row BIGINT, log_units DOUBLE"
        )
        rare_counts = _rare_counts(
            encoded, counts.where(F.col("count") < vocabulary.min_count)
        )
        n_unknown = F.size("rare") - F.zeroifnull("rare_known")
        log_counts = (
            F.col("log_counts")
            + F.zeroifnull("rare_log_counts")
            + n_unknown * math.log10(SMOOTHING)
        )
        log_total = math.log10(
            vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1)
        )
        scores = (
            encoded.join(predictions, "row")
            .join(rare_counts, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - n_unknown).alias("n_known"),
                F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
                (F.col("log_units") + log_counts - F.col("log_masses")).alias("score"),
            )
        )
        return write_scratch_table(scores, "lm-scores")


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of each text's words and end token as a ragged array."""
    words = Words(pc.ascii_lower(texts))
    unit_mask = np.uint64(_SHARED_UNITS - 1)
    keys = (words.hashes() & ~unit_mask) | (mix64(words.initials(3)) & unit_mask)
    return np.insert(
        keys.view(np.int64), words.offsets[1:], _END_KEY
    ), words.offsets + np.arange(len(words.offsets))


def _count(batches: Batches) -> Iterator[list]:
    for batch in batches:
        keys = np.concatenate(
            [
                _token_keys(batch_slice["text"])[0]
                for batch_slice in arrays.slice_batches([batch])
            ]
        )
        keys.sort()
        group_offsets = arrays.find_group_offsets(keys)
        yield [keys[group_offsets[:-1]], np.diff(group_offsets)]


def _build_vocabulary(counts: DataFrame, broadcast_words: int) -> _Vocabulary:
    # Safe to collect: at most one row per shared unit and power-of-two count bucket.
    histogram = (
        counts.groupBy(
            F.pmod("key", F.lit(_SHARED_UNITS)).alias("unit"),
            F.length(F.bin("count")).alias("bits"),
        )
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct"))
        .toArrow()
    )
    shared_units, bit_lengths, n_tokens, n_distinct = arrays.columns_to_numpy(
        histogram, "unit", "bits", "tokens", "distinct"
    )
    min_count = next(
        1 << exponent
        for exponent in range(64)
        if n_distinct[bit_lengths > exponent].sum() <= broadcast_words
    )
    frequent = counts.where(
        (F.col("count") >= min_count) | (F.col("key") == _END_KEY)
    ).toArrow()
    keys, key_counts = arrays.columns_to_numpy(
        frequent.sort_by([("count", "descending"), ("key", "ascending")]),
        "key",
        "count",
    )

    units = _shared_units(keys)
    top_word_indices = np.flatnonzero(keys != _END_KEY)[: _FIRST_SHARED - 1]
    units[top_word_indices] = np.arange(1, len(top_word_indices) + 1)
    is_dedicated = units < _FIRST_SHARED
    masses = np.full(_UNITS, _UNUSED_MASS)
    masses[END] = SMOOTHING
    masses[units[is_dedicated]] = key_counts[is_dedicated] + SMOOTHING
    total_masses = np.bincount(
        shared_units, n_tokens + SMOOTHING * n_distinct, _SHARED_UNITS
    )
    dedicated_masses = np.bincount(
        keys[is_dedicated] % _SHARED_UNITS,
        key_counts[is_dedicated] + SMOOTHING,
        _SHARED_UNITS,
    )
    masses[_FIRST_SHARED:] = total_masses - dedicated_masses + SMOOTHING
    return _Vocabulary(
        keys,
        key_counts,
        units,
        min_count,
        masses,
        int(n_tokens.sum()),
        int(n_distinct.sum()),
    )


def _shared_units(keys: np.ndarray) -> np.ndarray:
    return np.where(
        keys == _END_KEY, END, _FIRST_SHARED + (keys & (_SHARED_UNITS - 1))
    ).astype(_UNIT)


def _encode(batches: Batches, vocabulary: Broadcast) -> Iterator[list]:
    """Yield each text's units, the log sums computable from the broadcast counts, and its ``rare`` token keys."""
    vocab: _Vocabulary = vocabulary.value
    key_index = pd.Index(vocab.keys)
    log_masses = np.log10(vocab.masses)
    # Missing keys get index -1, which selects the appended sentinel entry.
    log_counts = np.append(np.log10(vocab.counts + SMOOTHING), 0)
    vocab_units = np.append(vocab.units, _UNIT.type(0))
    for batch in arrays.slice_batches(batches):
        keys, offsets = _token_keys(batch["text"])
        indices = key_index.get_indexer(keys)
        rare_keys, rare_offsets = arrays.select(keys, offsets, indices < 0)
        units = vocab_units[indices]
        units[indices < 0] = _shared_units(rare_keys)
        sums = [
            np.add.reduceat(values, offsets[:-1])
            for values in (log_counts[indices], log_masses[units])
        ]
        packed_units = arrays.to_binary(units, offsets)
        yield [
            batch["doc_id"],
            batch["phase"],
            packed_units,
            np.diff(offsets),
            *sums,
            arrays.to_list_array(rare_keys, rare_offsets),
        ]


def _train(
    encoded: DataFrame, model: Gru, window: int, learning_rate: float, updates: float
) -> tuple[Gru, float]:
    """Train a model replica on each partition, then average the replicas weighted by token count."""

    def train_partition(batches: Batches) -> Iterator[list]:
        trainer = Trainer(model, window, learning_rate, updates)
        n_tokens = 0
        for batch in arrays.slice_batches(batches, "units", _SLICE_BYTES):
            units, _ = arrays.from_binary(batch["units"], _UNIT)
            trainer.learn(units)
            n_tokens += len(units)
        if n_tokens:
            yield [
                [
                    (
                        n_tokens
                        * np.concatenate([[1, trainer.updates], trainer.model.flat])
                    ).tobytes()
                ]
            ]

    def sum_replicas(batches: Batches) -> Iterator[list]:
        total = sum(
            np.frombuffer(replica)
            for batch in batches
            for replica in batch["sums"].to_pylist()
        )
        if np.ndim(total):
            yield [[total.tobytes()]]

    replicas = map_batches(
        encoded.select("units"), train_partition, "sums BINARY"
    ).repartition(_SUMMING_TASKS)
    totals = [
        np.frombuffer(row.sums)
        for row in map_batches(replicas, sum_replicas, "sums BINARY").collect()
    ]
    if not totals:
        return model, updates
    weighted_mean = sum(totals) / sum(total[0] for total in totals)
    return (
        Gru(model.classes, model.hidden, weighted_mean[2:].astype(np.float32)),
        weighted_mean[1],
    )


def _predict(batches: Batches, model: Gru, window: int) -> Iterator[list]:
    for batch in arrays.slice_batches(batches, "units", _SLICE_BYTES):
        yield [
            batch["row"],
            model.log_probabilities(*arrays.from_binary(batch["units"], _UNIT), window)
            / math.log(10),
        ]


def _rare_counts(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Count each text's rare tokens that were seen in training, and sum their smoothed log counts."""
    tokens = encoded.select("row", F.explode("rare").alias("key"))
    return (
        spread_join(tokens, counts, ["key"], "inner", "row")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + SMOOTHING)).alias("rare_log_counts"),
        )
    )
