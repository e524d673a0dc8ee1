"""Word shingling, MinHash signatures, and verification of candidate pairs within a task."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from peakcast.llm.texts import (
    GOLDEN_GAMMA,
    WHITE_SPACE,
    Texts,
    counts_to_offsets,
    records,
    rolling_hashes,
    splitmix64_mix,
)

# Pairs whose signature similarity is up to this many standard deviations below the threshold still get an exact check.
_SIGNATURE_SLACK = 5


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two documents are near-duplicates if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent``. They become a candidate pair if all ``rows`` MinHash values match in one of the ``bands``. With the
    defaults, the false negative rate is about three per million pairs at exactly 75%, and five per billion at 80%.
    """

    width: int = 5
    percent: int = 75
    bands: int = 48
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.width, self.bands, self.rows) < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} is no valid setting")

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return the size and digest of each text's shingle set, and its LSH bucket in each band."""
        shingle_sets = self.shingle_sets(texts)
        min_hashes = self.signatures(shingle_sets).reshape(
            len(shingle_sets), self.bands, self.rows
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            buckets = splitmix64_mix(buckets * GOLDEN_GAMMA + min_hashes[:, :, row])
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * self.bands
        return records(
            n_shingles=np.array([len(shingles) for shingles in shingle_sets]),
            digest=pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
            ),
            buckets=pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64)),
        )

    def evidence(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's verification inputs: the low byte of each MinHash value, and the full shingle set."""
        shingle_sets = self.shingle_sets(texts)
        return records(
            signature=pa.array(
                [
                    min_hashes.tobytes()
                    for min_hashes in self.signatures(shingle_sets).astype(np.uint8)
                ]
            ),
            shingles=pa.array([shingles.tobytes() for shingles in shingle_sets]),
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text under ``width`` words is one shingle."""
        words = Texts.of(texts).lower().words(WHITE_SPACE)
        word_hashes = words.hashes()
        shingles = rolling_hashes(word_hashes, self.width)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < self.width:
                shingle_sets.append(
                    rolling_hashes(word_hashes[start:end], self.width)[:1]
                )
            else:
                sorted_shingles = np.sort(shingles[start : end - self.width + 1])
                shingle_sets.append(
                    sorted_shingles[
                        np.concatenate(
                            [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                        )
                    ]
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures with ``bands * rows`` universal multiply-add-shift hashes. Empty sets get 0."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        keys = np.concatenate(shingle_sets) >> 32
        starts = counts_to_offsets(sizes[sizes > 0])[:-1]
        random_bytes = hashlib.shake_128(f"minhash {self.seed}".encode()).digest(
            16 * self.bands * self.rows
        )
        min_hashes = np.empty((self.bands * self.rows, len(starts)), np.uint64)
        hashed = np.empty_like(keys)
        for row, (multiplier, increment) in zip(
            min_hashes, np.frombuffer(random_bytes, "<u8").reshape(-1, 2)
        ):
            np.add(np.multiply(keys, multiplier, out=hashed), increment, out=hashed)
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(shingle_sets), len(min_hashes)), np.uint64)
        signatures[sizes > 0] = min_hashes.T >> 32
        return signatures

    def link_tile(self, rows: Iterable[tuple]) -> Iterator[tuple[int, int]]:
        """Compare the documents in one tile and yield the edges of a spanning forest of its near-duplicates.

        Rows are ``TileMember`` tuples, with the build side (``stays``) first. Each probe row is compared with all
        preceding build rows: by signature, then by full shingle set unless the two are already connected.
        """
        n_hashes = self.bands * self.rows
        threshold = self.percent / 100
        min_matches = n_hashes * threshold - _SIGNATURE_SLACK * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )
        tile = None
        for is_build_side, members in groupby(
            map(TileMember._make, rows), attrgetter("stays")
        ):
            if is_build_side:
                tile = _Tile(members := list(members))
            for index, member in enumerate(members if tile else ()):
                if member.probes:
                    component_id = tile.groups[index] if is_build_side else member.node
                    candidates = np.flatnonzero(
                        (tile.agreement(member) >= min_matches)
                        & (tile.groups != component_id)
                    )
                    candidates = (
                        candidates[candidates < index] if is_build_side else candidates
                    )
                    if len(candidates):
                        yield from tile.connect(
                            component_id,
                            candidates[
                                tile.are_linked(member, candidates, self.percent)
                            ],
                        )


class TileMember(NamedTuple):
    """A document in a tile, on the build side (``stays``), the probe side (``probes``), or both."""

    tile: int
    stays: bool
    probes: bool
    node: int
    signature: bytes
    shingles: bytes


class _Tile:
    """A tile's build side: signatures, a bitmap index of shingles, and the current component ids (``groups``)."""

    def __init__(self, members: list[TileMember]) -> None:
        shingle_sets = [np.frombuffer(member.shingles, np.uint64) for member in members]
        self.groups = np.array([member.node for member in members])
        self._signatures = np.array(
            [np.frombuffer(member.signature, np.uint8) for member in members]
        )
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._shingles, shingle_indices = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        member_indices = np.repeat(np.arange(len(members)), self._sizes)
        self._holders = np.zeros(
            (len(self._shingles), (len(members) + 7) // 8), np.uint8
        )
        np.add.at(
            self._holders,
            (shingle_indices, member_indices >> 3),
            (128 >> (member_indices & 7)).astype(np.uint8),
        )

    def agreement(self, probe: TileMember) -> np.ndarray:
        """Count the signature positions at which each build-side document matches the probe."""
        return (self._signatures == np.frombuffer(probe.signature, np.uint8)).sum(
            axis=1, dtype=np.int32
        )

    def are_linked(
        self, probe: TileMember, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return a mask of the candidates whose exact Jaccard similarity with the probe is at least ``percent``."""
        shingles = np.frombuffer(probe.shingles, np.uint64)
        indices = self._shingles.searchsorted(shingles)
        indices = indices[self._shingles.take(indices, mode="clip") == shingles]
        blocks = (
            self._holders[indices[start : start + 255]]
            for start in range(0, len(indices), 255)
        )
        n_shared = sum(
            np.unpackbits(block, axis=1)
            .sum(axis=0, dtype=np.uint8)[candidates]
            .astype(int)
            for block in blocks
        )
        return 100 * n_shared >= percent * (
            len(shingles) + self._sizes[candidates] - n_shared
        )

    def connect(self, component_id: int, matches: np.ndarray) -> list[tuple[int, int]]:
        """Merge a component with those of the matched build-side documents, and return the new edges."""
        min_id, *other_ids = sorted({int(component_id), *self.groups[matches].tolist()})
        for other_id in other_ids:
            self.groups[self.groups == other_id] = min_id
        return [(other_id, min_id) for other_id in other_ids]
