"""Byte-level BPE tokenizer that loads a published rank file and encodes each distinct word in a batch only once."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from peakcast.llm.texts import Texts, to_binary_array, counts_to_offsets, concat_ranges

# Pre-tokenization regex used by GPT-2-style byte-level vocabularies before BPE merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The lookahead uses one stack entry per whitespace character and overflows at a million, so long runs are chunked.
MAX_BLANK_RUN = 1 << 16
_BOUNDED_PATTERN = SPLIT_PATTERN.replace(
    r"\s+(?!\S)", rf"\s{{1,{MAX_BLANK_RUN}}}(?!\S)"
)

_SPACES = [char.encode() for char in map(chr, range(0x3001)) if char.isspace()]
_ONE_BYTE_SPACES = [space[0] for space in _SPACES if len(space) == 1]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space[-2:]) for space in _SPACES if len(space) > 1
]
# Words are split wherever a space follows a non-whitespace character, so no word can contain this separator.
WORD_SEPARATOR = "| "


class Tokenizer:
    """A lossless tokenizer. ``end_of_text``, the first id after the ranks, terminates each text and pads sequences."""

    def __init__(self, rank_file: str) -> None:
        """Load a local ``.tiktoken`` file with one Base64 token and rank per line. Only the driver needs the file."""
        lines = (
            line.split() for line in Path(rank_file).read_bytes().splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")
        self._encoding = tiktoken.Encoding(
            Path(rank_file).name,
            pat_str=_BOUNDED_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={WORD_SEPARATOR: self.end_of_text},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, each terminated by ``end_of_text``, and the text offsets.

        No ``SPLIT_PATTERN`` match extends from a non-whitespace character into a space, so the words between those
        boundaries can be encoded independently with the same result. Most words repeat, so deduplicating them skips
        most BPE merges. Whitespace is merged in chunks of ``MAX_BLANK_RUN`` characters and is fully preserved.
        """
        buffer = Texts.of(texts, end=b"")
        boundaries = find_word_boundaries(buffer)
        words = to_binary_array(buffer.data, boundaries).dictionary_encode()
        joined_words = Texts.of(
            words.dictionary, end=WORD_SEPARATOR.encode()
        ).data.decode(errors="replace")
        word_tokens = self._encoding.encode_to_numpy(
            joined_words, allowed_special="all"
        ).astype(self.dtype)
        ends = np.flatnonzero(word_tokens == self.end_of_text)
        token_counts = np.diff(ends, prepend=-1) - 1

        word_indices = words.indices.to_numpy()
        ids = word_tokens[
            concat_ranges(
                (ends - token_counts)[word_indices], token_counts[word_indices]
            )
        ]
        offsets = counts_to_offsets(token_counts[word_indices])[
            np.searchsorted(boundaries, buffer.offsets)
        ]
        return np.insert(ids, offsets[1:], self.end_of_text), offsets + np.arange(
            len(offsets)
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping ``end_of_text`` tokens."""
        return self._encoding.decode(ids[ids != self.end_of_text].tolist())


def find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces known to follow a non-whitespace character."""
    codes = texts.codes
    spaces = np.flatnonzero(codes[1:] == ord(" ")) + 1
    prev_byte = codes[spaces - 1]
    prev_two_bytes = codes[spaces - 2].astype(np.uint16) << 8 | prev_byte
    follows_whitespace = np.isin(prev_byte, _ONE_BYTE_SPACES) | np.isin(
        prev_two_bytes, _MULTIBYTE_SPACE_SUFFIXES
    )
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[spaces[~follows_whitespace]] = is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
