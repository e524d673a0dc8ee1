"""Executor-side functions that count hashed byte trigrams and sum their weights over Arrow batches of texts."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_FEATURES = 2**16

_BYTES_AT_ONCE = 2**17
_HASH_SEED = 42


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the hashed trigrams in the ``bytes`` column by ``lang`` and ``feature``.

    ``n`` is the number of occurrences of a feature, and ``n_texts`` is the number of texts that start with it.
    """
    totals = defaultdict(lambda: np.zeros((2, N_FEATURES), np.int64))
    for batch in batches:
        tags = batch["lang"].dictionary_encode("encode")
        for index, tag in enumerate(tags.dictionary.to_pylist()):
            for features, starts in _hash_trigrams(
                batch["bytes"].filter(pc.equal(tags.indices, index))
            ):
                np.add.at(totals[tag][0], features, 1)
                np.add.at(totals[tag][1], features[starts], 1)
    for tag, (n, n_texts) in totals.items():
        feature_ids = np.flatnonzero(n).astype(np.int32)
        lang = pa.repeat(pa.scalar(tag, pa.string()), len(feature_ids))
        yield pa.record_batch(
            {
                "lang": lang,
                "feature": feature_ids,
                "n": n[feature_ids],
                "n_texts": n_texts[feature_ids],
            }
        )


def sum_weights(texts: pa.Array, weights: np.ndarray) -> pa.ListArray:
    """For each text, sum each row of ``weights`` over the text's features."""
    sums = [np.empty((0, len(weights)), np.int64)]
    for features, starts in _hash_trigrams(texts):
        sums.append(
            np.column_stack(
                [
                    np.add.reduceat(row[features], starts, dtype=np.int64)
                    for row in weights
                ]
            )
        )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(weights)
    return pa.ListArray.from_arrays(offsets, np.concatenate(sums).ravel())


def _hash_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature ids and each text's start offset into them, in chunks of whole texts.

    Every text must be at least three bytes long.
    """
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    _, chunk_starts = np.unique(offsets[:-1] // _BYTES_AT_ONCE, return_index=True)
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        chunk_offsets = offsets[start : end + 1] - offsets[start]
        hashes = _murmur3(
            np.frombuffer(data_buffer, np.int8, chunk_offsets[-1], offsets[start])
        )
        within_text_hashes = np.delete(
            hashes, np.concatenate([chunk_offsets[1:-1] - 2, chunk_offsets[1:-1] - 1])
        )
        yield (within_text_hashes & (N_FEATURES - 1)).astype(np.intp), chunk_offsets[
            :-1
        ] - 2 * np.arange(end - start)


def _murmur3(data: np.ndarray) -> np.ndarray:
    """Hash each window of three signed bytes exactly as Spark's ``hash`` does. Saved profiles are keyed by this hash."""
    mixed = _rotate_left(data.astype(np.uint32) * 0xCC9E2D51, 15) * 0x1B873593
    state = _HASH_SEED
    for byte in (mixed[:-2], mixed[1:-1], mixed[2:]):
        state = _rotate_left(state ^ byte, 13) * 5 + 0xE6546B64
    state ^= 3
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return state ^ state >> 16


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return words << bits | words >> (32 - bits)
