"""Encode and align the distinct words of a batch with a byte-level BPE tokenizer (A) and a SentencePiece one (B).

Neither tokenizer produces a token that extends from a non-whitespace character into a space. Texts are therefore split
before those spaces, each distinct word is encoded and aligned once, and per-text metrics are aggregated from per-word
metrics. Encoding dominates the cost, so each task also caches the words from its earlier batches.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from peakcast.llm.texts import (
    MEGABYTE,
    Texts,
    to_binary_array,
    counts_to_offsets,
    concat_ranges,
)
from peakcast.llm.tokenizer import (
    WORD_SEPARATOR,
    MAX_BLANK_RUN,
    SPLIT_PATTERN,
    find_word_boundaries,
)

# Each tokenizer emits at most one token per byte, so this also bounds the number of cached tokens.
WORD_CACHE_BYTES = 4 * MEGABYTE

# Bytes that a byte-level vocabulary maps to themselves. The remaining bytes map to U+0100, U+0101, etc. in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class TokenizerPair:
    """Two tokenizers. ``twins`` maps each A id to its exact match, the B id with identical bytes, or to -1 if none."""

    def __init__(self, byte_level_file: str, sentencepiece_file: str) -> None:
        """Load a local ``tokenizers`` JSON file and a local SentencePiece model. Only the driver needs the files."""
        self._a = _ByteLevelModel(byte_level_file)
        self._b = _PieceModel(sentencepiece_file)
        b_ids = self._b.ids_by_bytes()
        self.twins = np.array(
            [b_ids.get(token, -1) for token in self._a.entries.to_pylist()], np.int32
        )
        self.n_a_ids, self.n_b_ids = len(self._a.entries), len(self._b.entries)

    def encode(self, words: pa.Array) -> EncodedWords:
        """Encode space-prefixed words. A word that does not round-trip through both tokenizers gets no tokens."""
        word_strings = (
            Texts.of(words, end=WORD_SEPARATOR.encode())
            .data.decode(errors="replace")
            .split(WORD_SEPARATOR)[:-1]
        )
        a = self._a.encode(word_strings)
        b = self._b.encode(word_strings)
        is_lossless = np.asarray(
            pc.and_(*(pc.equal(tokens.joined(), words) for tokens in (a, b)))
        )
        return EncodedWords(words, a.only(is_lossless), b.only(is_lossless))

    def align(self, texts: pa.Array, cache: WordCache | None = None) -> Alignment:
        """Prefix each text with a space, then encode and align it.

        A text that is null, empty or does not round-trip through both tokenizers gets no tokens.
        """
        texts = texts.cast(pa.large_binary())
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        prefixed = pc.if_else(
            pc.equal(texts, empty),
            empty,
            pc.binary_join_element_wise(space, texts, empty),
        )
        buffer = Texts.of(prefixed, end=b"")
        boundaries = find_word_boundaries(buffer)
        words = to_binary_array(buffer.data, boundaries).dictionary_encode()
        encoded = (cache or self).encode(words.dictionary)

        word_indices = words.indices.to_numpy()
        n_words = np.diff(np.searchsorted(boundaries, buffer.offsets))
        is_lossless = segment_sums((encoded.a.counts == 0)[word_indices], n_words) == 0
        word_indices = word_indices[np.repeat(is_lossless, n_words)]
        return Alignment(
            word_indices, n_words * is_lossless, encoded.a, encoded.b, self
        )


class WordCache:
    """Per-task cache of encoded words, limited to ``max_bytes`` of word data.

    On overflow the cache resets to the latest batch, so it adapts to changes in language or source.
    """

    def __init__(self, pair: TokenizerPair, max_bytes: int = WORD_CACHE_BYTES) -> None:
        self._pair, self._max_bytes = pair, max_bytes
        self._known: EncodedWords | None = None

    def encode(self, words: pa.Array) -> EncodedWords:
        """Encode distinct words like ``TokenizerPair.encode``, running the tokenizers only on cache misses."""
        if self._known is None:
            cached = encoded = self._pair.encode(words)
        else:
            cache_indices = (
                pc.index_in(words, self._known.words).fill_null(-1).to_numpy()
            )
            is_miss = cache_indices < 0
            cached = self._known.followed_by(self._pair.encode(words.filter(is_miss)))
            encoded = cached.take(
                np.where(
                    is_miss,
                    len(self._known.words) + np.cumsum(is_miss) - 1,
                    cache_indices,
                )
            )
        self._known = next(
            (
                candidate
                for candidate in (cached, encoded)
                if candidate.n_bytes <= self._max_bytes
            ),
            None,
        )
        return encoded


@dataclass(frozen=True)
class EncodedWords:
    """Distinct words with their tokens from tokenizers A and B."""

    words: pa.Array
    a: Tokens
    b: Tokens

    @property
    def n_bytes(self) -> int:
        return self.words.total_values_length

    def take(self, indices: np.ndarray) -> EncodedWords:
        return EncodedWords(
            self.words.take(indices), self.a.take(indices), self.b.take(indices)
        )

    def followed_by(self, other: EncodedWords) -> EncodedWords:
        words = pa.concat_arrays([self.words, other.words])
        return EncodedWords(
            words, self.a.followed_by(other.a), self.b.followed_by(other.b)
        )


@dataclass(frozen=True)
class Tokens:
    """Tokenized words: the flattened token ``ids``, token ``counts`` per word, and each id's bytes in ``entries``."""

    ids: np.ndarray
    counts: np.ndarray
    entries: pa.Array

    def only(self, mask: np.ndarray) -> Tokens:
        """Keep the tokens of the words selected by ``mask``. Other words remain, with zero tokens."""
        return Tokens(
            self.ids[np.repeat(mask, self.counts)], self.counts * mask, self.entries
        )

    def take(self, indices: np.ndarray) -> Tokens:
        """Return the tokens of the words at ``indices``."""
        counts = self.counts[indices]
        return Tokens(
            self.ids[concat_ranges(counts_to_offsets(self.counts)[indices], counts)],
            counts,
            self.entries,
        )

    def followed_by(self, other: Tokens) -> Tokens:
        return Tokens(
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.counts, other.counts]),
            self.entries,
        )

    def joined(self) -> pa.Array:
        """Decode each word's tokens back to bytes."""
        return _join_strings(self.entries.take(self.ids), self.counts, b"")

    def ends(self) -> np.ndarray:
        """Return the end byte offset of each token."""
        return np.cumsum(pc.binary_length(self.entries).to_numpy()[self.ids])


@dataclass(frozen=True)
class Links:
    """Token links of distinct words: link ``counts`` per word, and each link's key and multiplicity (``times``)."""

    counts: np.ndarray
    keys: np.ndarray
    times: np.ndarray

    def only(self, mask: np.ndarray) -> Links:
        return Links(segment_sums(mask, self.counts), self.keys[mask], self.times[mask])


class Alignment:
    """Alignment groups and token links for a batch of texts.

    A group ends wherever an A token and a B token end at the same offset, and links each of its A tokens to each of its
    B tokens. Text ``i`` consists of the next ``n_words[i]`` entries of ``word_indices``, which index the words in ``a``
    and ``b``.
    """

    def __init__(
        self,
        word_indices: np.ndarray,
        n_words: np.ndarray,
        a: Tokens,
        b: Tokens,
        pair: TokenizerPair,
    ) -> None:
        self.a, self.b = a, b
        self._numbers = word_indices
        self._n_words = n_words
        self._pair = pair
        a_ends, b_ends = a.ends(), b.ends()
        b_indices = np.searchsorted(b_ends, a_ends)
        is_group_end = b_ends[b_indices] == a_ends
        self.n_groups = segment_sums(is_group_end, a.counts)
        self._a_sizes = np.diff(np.flatnonzero(is_group_end), prepend=-1)
        self._b_sizes = np.diff(b_indices[is_group_end], prepend=-1)

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum a metric over each text, given its value for each distinct word."""
        return segment_sums(word_values[self._numbers], self._n_words)

    def spelled_groups(self) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a, b = (
            _join_strings(pa.array(tokens.ids).cast(pa.large_string()), sizes, ",")
            for tokens, sizes in ((self.a, self._a_sizes), (self.b, self._b_sizes))
        )
        word_groups = _join_strings(
            pc.binary_join_element_wise(a, b, pa.scalar("|", a.type)),
            self.n_groups,
            ";",
        )
        return _join_strings(word_groups.take(self._numbers), self._n_words, ";").cast(
            pa.string()
        )

    def links(self) -> tuple[Links, Links]:
        """Return the exact-match links, keyed by A id, and all other links, keyed by ``a * n_b_ids + b``.

        A group consisting of one token and its exact match is a single link and is never expanded. In other groups,
        ids are deduplicated before taking the cross product. Exact matches found there go into the first result, so
        no pair is counted in both.
        """
        group_words = np.repeat(np.arange(len(self.n_groups)), self.n_groups)
        exact_b_ids = self._pair.twins
        first_a = self.a.ids[counts_to_offsets(self._a_sizes)[:-1]]
        first_b = self.b.ids[counts_to_offsets(self._b_sizes)[:-1]]
        is_regular = exact_b_ids[first_a] == first_b

        a_group, a, a_freqs = _count_distinct_ids(
            self.a.ids, self._a_sizes, ~is_regular
        )
        b_group, b, b_freqs = _count_distinct_ids(
            self.b.ids, self._b_sizes, ~is_regular
        )
        n_b = np.bincount(b_group, minlength=len(group_words))
        left = np.repeat(np.arange(len(a)), n_b[a_group])
        right = concat_ranges(counts_to_offsets(n_b)[a_group], n_b[a_group])
        link_words = group_words[a_group[left]]
        a = a[left]
        b = b[right]
        link_freqs = a_freqs[left] * b_freqs[right]
        is_exact = exact_b_ids[a] == b

        def group_by_word(
            word_indices: np.ndarray, keys: np.ndarray, freqs: np.ndarray
        ) -> Links:
            order = np.argsort(word_indices, kind="stable")
            return Links(
                np.bincount(word_indices, minlength=len(self.n_groups)),
                keys[order],
                freqs[order],
            )

        regular_links = (
            group_words[is_regular],
            first_a[is_regular],
            np.ones(is_regular.sum(), np.int64),
        )
        exact_links = map(
            np.concatenate,
            zip(
                regular_links, (link_words[is_exact], a[is_exact], link_freqs[is_exact])
            ),
        )
        return group_by_word(*exact_links), group_by_word(
            link_words, a * self._pair.n_b_ids + b, link_freqs
        ).only(~is_exact)

    def occurrences(self, links: Links) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text and each link in it, return the text index, link index and frequency of the link's word."""
        row_indices, word_indices, word_freqs = self._distinct_words
        n_links = links.counts[word_indices]
        link_indices = concat_ranges(
            counts_to_offsets(links.counts)[word_indices], n_links
        )
        return (
            np.repeat(row_indices, n_links),
            link_indices,
            np.repeat(word_freqs, n_links),
        )

    def count_texts(self, links: Links) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys of ``links`` that occur in at least one text, and their document frequencies."""
        keys, key_indices = np.unique(links.keys, return_inverse=True)
        row_indices, link_indices, _ = self.occurrences(links)
        row_key_pairs = np.sort(row_indices << 32 | key_indices[link_indices])
        n_texts = np.bincount(
            row_key_pairs[np.diff(row_key_pairs, prepend=-1) > 0] & 0xFFFFFFFF,
            minlength=len(keys),
        )
        return keys[n_texts > 0], n_texts[n_texts > 0]

    @cached_property
    def _distinct_words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _count_distinct_ids(
            self._numbers, self._n_words, np.ones(len(self._n_words), bool)
        )


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive segments whose lengths are given by ``counts``."""
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def _count_distinct_ids(
    ids: np.ndarray, sizes: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the segment index, id and frequency of each distinct id in the segments selected by ``mask``."""
    segment_indices = np.repeat(np.arange(len(sizes)), sizes)
    keys, freqs = np.unique(
        (segment_indices << 32 | ids)[mask[segment_indices]], return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, freqs


def _join_strings(
    strings: pa.Array, counts: np.ndarray, separator: str | bytes
) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(counts_to_offsets(counts), strings),
        pa.scalar(separator, strings.type),
    )


class _ByteLevelModel:
    """A GPT-2-style model loaded from a ``tokenizers`` file, with special tokens disabled.

    If the merges produce ids in increasing order and every token encodes to itself, merging by id is equivalent to
    applying the merge list. ``tiktoken`` merges by id several times faster, so it handles all words except those long
    enough to overflow its stack.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_bytes())
        pre_tokenizer = config.get("pre_tokenizer") or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or config.get("normalizer")
        ):
            raise ValueError(
                f"{path} must cut unchanged texts with the ByteLevel pre-tokenizer and its own pattern"
            )
        plain_config = config | {
            "added_tokens": [],
            "truncation": None,
            "padding": None,
        }
        self._by_list = tokenizers.Tokenizer.from_str(json.dumps(plain_config))

        vocab = config["model"]["vocab"]
        merged_tokens = [
            "".join(merge).replace(" ", "") for merge in config["model"]["merges"]
        ]
        is_in_order = np.all(np.diff([vocab[token] for token in merged_tokens]) > 0)
        has_non_special_added_tokens = not all(
            token["special"] for token in config.get("added_tokens", [])
        )
        if (
            has_non_special_added_tokens
            or not is_in_order
            or any(len(self._by_list.model.tokenize(t)) > 1 for t in merged_tokens)
        ):
            raise ValueError(
                f"{path} has tokens that its merges do not make in the order of their ids"
            )

        unicode_to_byte = dict(
            enumerate(
                (byte for byte in range(256) if byte not in _PRINTABLE_BYTES),
                start=0x100,
            )
        )
        bytes_by_id = {
            token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token, token_id in vocab.items()
        }
        self.entries = pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.large_binary(),
        )
        ranks = {
            bytes_by_id[vocab[token]]: vocab[token]
            for token in (*merged_tokens, *(t for t in vocab if len(t) == 1))
        }
        special_tokens = {WORD_SEPARATOR: len(self.entries)}
        self._by_id = tiktoken.Encoding(
            path,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, words: list[str]) -> Tokens:
        joined_words = WORD_SEPARATOR.join(
            [word if len(word) <= MAX_BLANK_RUN else "" for word in words] + [""]
        )
        ids = self._by_id.encode_to_numpy(joined_words, allowed_special="all").astype(
            np.int32
        )
        ends = np.flatnonzero(ids == len(self.entries))
        counts = np.diff(ends, prepend=-1) - 1
        for word_idx in np.flatnonzero(counts == 0)[::-1]:
            fallback_ids = self._by_list.encode(
                words[word_idx], add_special_tokens=False
            ).ids
            ids, counts[word_idx] = np.insert(ids, ends[word_idx], fallback_ids), len(
                fallback_ids
            )
        return Tokens(ids[ids < len(self.entries)], counts, self.entries)


class _PieceModel:
    """A SentencePiece model that prepends a space (dummy prefix) to its input."""

    def __init__(self, path: str) -> None:
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for token_id, piece in enumerate(
                model.id_to_piece(list(range(model.vocab_size())))
            )
        ]
        if any(b" " in token.lstrip(b" ") for token in token_bytes):
            raise ValueError(f"{path} has pieces that span words")
        self.entries = pa.array(token_bytes, pa.large_binary())
        # Empty input gets no dummy prefix, so derive the ids of a trailing space by encoding it after a word.
        self._last_space = model.encode("a ")[len(model.encode("a")) :]

    def ids_by_bytes(self) -> dict[bytes, int]:
        """Map token bytes to ids, preferring a regular piece over a byte-fallback piece with the same bytes."""
        token_bytes = self.entries.to_pylist()
        return {
            token_bytes[i]: i
            for i in sorted(
                range(len(token_bytes)), key=self._model.is_byte, reverse=True
            )
        }

    def encode(self, words: list[str]) -> Tokens:
        ids_per_word = self._model.encode([word[1:] for word in words], num_threads=1)
        if " " in words:
            ids_per_word[words.index(" ")] = self._last_space
        counts = np.fromiter(map(len, ids_per_word), np.int64, len(words))
        return Tokens(
            np.fromiter(chain.from_iterable(ids_per_word), np.int32),
            counts,
            self.entries,
        )
