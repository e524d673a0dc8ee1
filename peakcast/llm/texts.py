"""Many texts as one byte buffer, so that a task finds, hashes and numbers their words without a Python loop."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MEGABYTE = 1024 * 1024

# Sets of bytes that part words. Bytes of non-ASCII characters are in none of them.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# 2**64 divided by the golden ratio: an odd multiplier whose bits show no pattern.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The finalising step of SplitMix64: a bijection of unsigned 64-bit integers that spreads every bit over all."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each pair, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def group_values_by_row(
    rows: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    """One list for each of ``n_rows`` rows, given the ascending row number of every value."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns of equal length as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive offsets, without copying them."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position, a hash of the ``width`` values from there on, or of as many as are left."""
    rolled = hashes.copy()
    for step in range(1, width):
        rolled *= GOLDEN_GAMMA
        rolled[:-step] += hashes[step:]
    return splitmix64_mix(rolled)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts laid end to end. Text ``i`` fills ``data`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, end: bytes = b"\n") -> Texts:
        """Gather a string column, nulls as empty texts. Each text gets ``end`` added, so that no word spans two."""
        nothing, end = (pa.scalar(value, pa.large_binary()) for value in (b"", end))
        ended = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(nothing), nothing, end
        )
        offsets = counts_to_offsets(pc.binary_length(ended).to_numpy())
        return cls(ended.buffers()[2].slice(0, offsets[-1]).to_pybytes(), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def lower(self) -> Texts:
        """The same texts with A to Z in lower case."""
        return Texts(self.data.lower(), self.offsets)

    def words(self, separators: bytes) -> Words:
        """The longest runs of bytes that are not among ``separators``."""
        inside = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Words(
            self.data, separators, starts, ends, np.searchsorted(starts, self.offsets)
        )

    def spans(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Turn places in ``data`` into the ``start`` and ``end``, in code points, within the texts ``rows``."""
        trailing_bytes = np.flatnonzero(self.codes & 0xC0 == 0x80)
        origin, start, end = (
            at - np.searchsorted(trailing_bytes, at)
            for at in (self.offsets[rows], starts, ends)
        )
        return {
            "start": (start - origin).astype(np.int32),
            "end": (end - origin).astype(np.int32),
        }


@dataclass(frozen=True)
class Words:
    """Where the words of some texts start and end. Text ``i`` holds the words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    separators: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's number, and the distinct words that the numbers stand for."""
        spelled = to_binary_array(
            self.data.translate(None, self.separators),
            counts_to_offsets(self.ends - self.starts),
        )
        encoded = spelled.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, taken eight bytes at a time."""
        octets = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = splitmix64_mix(
            octets[self.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long = np.flatnonzero(lengths > 8)
        n_more = (lengths[long] - 1) // 8
        word = np.repeat(long, n_more)
        skipped = 8 * concat_ranges(np.ones_like(n_more), n_more)
        more = (
            octets[self.starts[word] + skipped]
            & _LEADING_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        )
        np.add.at(
            hashes,
            word,
            splitmix64_mix(more + skipped.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return splitmix64_mix(hashes)


def split_into_chunks(texts: pa.Array, max_bytes: int) -> list[slice]:
    """Cut a column into even runs of whole texts, of about ``max_bytes`` at most unless a single text is longer."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    marks = np.linspace(0, total, total // max_bytes + 2)[1:-1]
    cuts = sorted({0, *np.searchsorted(ends, marks, "right").tolist(), len(texts)})
    return [slice(start, stop) for start, stop in pairwise(cuts)]


def make_text_udf(
    compute: Callable[..., pa.Array], result_type: str, chunk_bytes: int
) -> Callable[..., Column]:
    """A column function that calls ``compute`` on bounded chunks of a text column, and of any further columns.

    It is declared non-deterministic only to keep the optimizer from running it a second time inside a filter.
    """

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for part in split_into_chunks(columns[0], chunk_bytes):
                yield compute(*(column[part] for column in columns))

    run.__name__ = compute.__name__
    return arrow_udf(run, result_type).asNondeterministic()
