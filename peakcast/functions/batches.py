"""Vectorized text processing on Arrow batches. Dictionary encoding avoids reprocessing repeated words in a batch."""

from __future__ import annotations

import string
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_DELIMITER_PATTERN = r"[^a-z_\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class Stemmer:
    """Rule-based stemmer configured with allowed word ``lengths``, stop words, lemmas and suffix rule tuples."""

    lengths: range
    stop_words: Sequence[str]
    lemmas: Mapping[str, str]
    rules: Sequence[tuple[int, int, str, str, int]]

    def terms(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's stems in order. Texts must be lowercase, and any non-ASCII characters must be letters."""
        raw_tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = raw_tokens.flatten().dictionary_encode()
        word_lists = pc.split_pattern_regex(encoded.dictionary, _WORD_DELIMITER_PATTERN)
        words = word_lists.flatten()
        is_excluded = pc.or_(
            pc.starts_with(words, "_"),
            pc.is_in(words, _to_string_array(self.stop_words)),
        )
        keep_mask = np.isin(pc.utf8_length(words), self.lengths) & ~np.asarray(
            is_excluded
        )
        words = words.filter(keep_mask)
        lemmas = pc.coalesce(
            _to_string_array(self.lemmas.values()).take(
                pc.index_in(words, _to_string_array(self.lemmas))
            ),
            words,
        )
        stems_by_token = pa.ListArray.from_arrays(
            np.append(0, keep_mask.cumsum())[word_lists.offsets], self.stems(lemmas)
        )
        stems = stems_by_token.take(encoded.indices)
        return pa.ListArray.from_arrays(
            stems.offsets.take(raw_tokens.offsets), stems.values, mask=texts.is_null()
        )

    def stems(self, words: pa.Array) -> pa.Array:
        """Stem each word by applying the first matching suffix rule of each step."""
        for _, step_rules in groupby(sorted(self.rules), key=lambda rule: rule[0]):
            lengths = pc.utf8_length(words).to_numpy()
            is_unmatched = np.ones(len(words), bool)
            for _, _, suffix, replacement, min_stem_length in step_rules:
                is_match = (
                    is_unmatched
                    & np.asarray(pc.ends_with(words, suffix))
                    & (lengths >= len(suffix) + min_stem_length)
                )
                if is_match.any():
                    stripped = pc.utf8_slice_codeunits(
                        words.filter(is_match), 0, -len(suffix) or None
                    )
                    words = pc.replace_with_mask(
                        words,
                        is_match,
                        pc.binary_join_element_wise(stripped, replacement, ""),
                    )
                    is_unmatched &= ~is_match
        return words


def term_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency and occurrence count of each ``term`` in the ``terms`` column, per batch."""
    for batch in batches:
        encoded = batch["terms"].flatten().dictionary_encode("encode")
        term_ids = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)
        doc_term_keys = np.sort(
            _get_parent_indices(batch["terms"]) * vocab_size + term_ids
        )
        doc_freq = np.bincount(
            doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0] % vocab_size
        )
        yield pa.record_batch(
            {
                "term": encoded.dictionary,
                "df": doc_freq,
                "n_occurrences": np.bincount(term_ids),
            }
        )


@dataclass(frozen=True)
class SentimentScorer:
    """Rule-based sentiment scorer. ``lexicon`` holds unique tokens with a ``valence``, ``booster`` or ``negator``."""

    lexicon: pa.StructArray
    wide_spaces: str
    capitals_emphasis: float
    booster_weights: Mapping[int, float]
    contrast_weights: tuple[float, float]

    def totals(self, texts: pa.Array, mixed_case: pa.Array) -> pa.Array:
        """Sum each text's valences after applying the capitalization, booster, negation and contrast rules."""
        raw_tokens = pc.ascii_split_whitespace(
            pc.replace_substring_regex(texts, f"[{self.wide_spaces}]", " ")
        )
        encoded = raw_tokens.flatten().dictionary_encode()
        vocab = pc.ascii_trim(encoded.dictionary.cast(pa.string()), string.punctuation)
        lower_vocab = _to_lowercase(vocab)
        _, valences, boosters, negators = self.lexicon.take(
            pc.index_in(lower_vocab, self.lexicon.field("token"))
        ).flatten()
        boosters = boosters.fill_null(0.0).to_numpy()
        negators = negators.fill_null(1.0).to_numpy()

        token_ids = encoded.indices.to_numpy()
        is_nonempty = np.asarray(pc.not_equal(vocab, ""))[token_ids]
        token_ids = token_ids[is_nonempty]
        row_ids = _get_parent_indices(raw_tokens)[is_nonempty]
        scored_pos = np.flatnonzero(np.asarray(valences.is_valid())[token_ids])
        scored_ids = token_ids[scored_pos]
        scored_rows = row_ids[scored_pos]

        has_lowercase = np.asarray(pc.match_substring_regex(vocab, r"\p{Ll}"))
        is_all_caps = (
            np.asarray(mixed_case.fill_null(False))[scored_rows]
            & ~has_lowercase[scored_ids]
        )
        emphasis = is_all_caps * self.capitals_emphasis
        negation = np.ones(len(scored_pos))
        for distance, weight in self.booster_weights.items():
            prev_pos = np.maximum(scored_pos - distance, 0)
            is_same_row = (scored_pos >= distance) & (row_ids[prev_pos] == scored_rows)
            emphasis += np.where(
                is_same_row, boosters[token_ids[prev_pos]] * weight, 0.0
            )
            negation *= np.where(is_same_row, negators[token_ids[prev_pos]], 1.0)

        but_pos = np.flatnonzero(np.asarray(pc.equal(lower_vocab, "but"))[token_ids])
        first_but_pos = np.full(len(texts), np.nan)
        np.fmin.at(first_but_pos, row_ids[but_pos], but_pos)
        contrast = np.select(
            [
                scored_pos < first_but_pos[scored_rows],
                scored_pos > first_but_pos[scored_rows],
            ],
            self.contrast_weights,
            1.0,
        )
        valence = np.asarray(valences)[scored_ids]
        totals = np.bincount(
            scored_rows,
            (valence + np.sign(valence) * emphasis) * negation * contrast,
            len(texts),
        )
        return pa.array(totals, pa.float64(), mask=np.asarray(texts.is_null()))


def _to_lowercase(words: pa.Array) -> pa.Array:
    """Lowercase words, using Python for non-ASCII: Arrow's 1:1 mapping mishandles dotted capital I and final sigma."""
    is_non_ascii = pc.invert(pc.string_is_ascii(words))
    lowercased = _to_string_array(
        word.lower() for word in words.filter(is_non_ascii).to_pylist()
    )
    return pc.replace_with_mask(pc.ascii_lower(words), is_non_ascii, lowercased)


def _get_parent_indices(list_array: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )


def _to_string_array(words: Iterable[str]) -> pa.Array:
    return pa.array(list(words), pa.string())
