"""A conditional random field (CRF) for word-level language identification.

It combines affix, character n-gram and lexicon features with learned transition scores between languages.
Training labels are document-level, so it is trained on synthetic code-switched chains spliced from short runs of words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peakcast.llm.crf import Lattice
from peakcast.llm.letters import tokenize_letter_runs
from peakcast.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    group_values_by_row,
    counts_to_offsets,
    concat_ranges,
    records,
    splitmix64_mix,
)

UNDETERMINED = "und"

# Each training text is split into consecutive runs, cycling through these lengths in words.
_RUN_WORDS = (4, 10, 20, 40)
_RUNS_PER_CHAIN = 3
_CHAINS_PER_STEP = 128
_MIN_STEPS = 60
_EPOCHS = 2
_LEARNING_RATE = 0.1
_TRANSITION_RATE = 0.5
_LEXICON_MIN_COUNT = 3
_FEATURE_BITS = 16
_MAX_GRAM = 4


@dataclass(frozen=True)
class LanguageTagger:
    """A trained CRF: its ``languages``, hashed feature ``weights``, ``transitions`` and lexicon.

    The lexicon holds the sorted hashes of words that are frequent in at least one language. Each has a code that
    identifies the set of languages in which it is frequent.
    """

    languages: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_codes: np.ndarray

    def label_texts(self, column: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, that language's expected share of words, and the text's segments."""
        texts = Texts.of(
            column if len(self.languages) else pa.nulls(len(column), pa.string())
        )
        word_ids, vocabulary, rows, starts, ends = _split_words(texts)
        lengths = np.bincount(rows, minlength=len(texts))
        scores = _score_words(self.weights, self.features(vocabulary))
        marginals = Lattice(scores, word_ids, lengths, self.transitions).marginals()

        label_names = pa.array([*self.languages.tolist(), UNDETERMINED], pa.string())
        shares = np.stack(
            [np.bincount(rows, probs, len(texts)) for probs in marginals.T]
        ) / np.maximum(lengths, 1)
        labels = marginals.argmax(axis=1)
        segment_starts = np.flatnonzero(
            np.diff(rows * len(label_names) + labels, prepend=-1)
        )
        n_words = np.diff(segment_starts, append=len(rows))
        segments = records(
            **texts.spans(
                rows[segment_starts],
                starts[segment_starts],
                ends[segment_starts + n_words - 1],
            ),
            lang=label_names.take(labels[segment_starts]),
            n_words=n_words.astype(np.int32),
        )
        return records(
            lang_pred=label_names.take(
                np.where(lengths > 0, shares.argmax(axis=0), len(self.languages))
            ),
            score=shares.max(axis=0).clip(0, 1),
            segments=group_values_by_row(rows[segment_starts], segments, len(texts)),
        )

    def features(self, vocabulary: pa.Array) -> Features:
        """Extract hashed features for distinct words. Words are space-padded, so boundary n-grams capture affixes."""
        buffer = Texts.of(vocabulary, end=b" ")
        hashes = buffer.words(b" ").hashes()
        lexicon_idx = np.minimum(
            np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1
        )
        in_lexicon = self.lexicon[lexicon_idx] == hashes
        word_slots = [
            _slots(hashes * in_lexicon),
            _slots(self.lexicon_codes[lexicon_idx] * in_lexicon + 1),
        ]

        chars = np.frombuffer(
            (b" " + buffer.data).decode().encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        is_space = chars == ord(" ")
        ngram_hashes = chars[:-1].copy()
        can_extend = np.ones(len(chars) - 1, bool)
        char_slots = [_slots(ngram_hashes)]
        for offset in range(1, _MAX_GRAM):
            # Stop extending an n-gram once it reaches the space after its word.
            n = max(len(chars) - offset, 0)
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:n] += chars[offset:] * can_extend[:n]
            can_extend[:n] &= ~is_space[offset:]
            char_slots.append(_slots(ngram_hashes))
        return Features(word_slots, char_slots, np.flatnonzero(is_space))


@dataclass(frozen=True)
class Features:
    """Weight row indices per word (``of_words``) and per n-gram start (``of_chars``), with word offsets in ``bounds``."""

    of_words: list[np.ndarray]
    of_chars: list[np.ndarray]
    bounds: np.ndarray


def _slots(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> 32)) * GOLDEN_GAMMA >> (64 - _FEATURE_BITS)).view(
        np.int64
    )


def _score_words(weights: np.ndarray, features: Features) -> np.ndarray:
    """Return each word's emission score for each language."""
    char_scores, word_scores = (
        sum(weights.take(s, axis=0) for s in slots)
        for slots in (features.of_chars, features.of_words)
    )
    return word_scores + np.add.reduceat(char_scores, features.bounds[:-1], axis=0)


def _weight_gradient(features: Features, errors: np.ndarray) -> np.ndarray:
    """Backpropagate per-word errors, one column per language, to the feature weights."""
    word_ids = np.arange(len(errors))
    char_word_ids = np.repeat(word_ids, np.diff(features.bounds))
    slots = np.concatenate(features.of_words + features.of_chars)
    slot_word_ids = np.concatenate(
        [word_ids] * len(features.of_words) + [char_word_ids] * len(features.of_chars)
    )
    return np.stack(
        [
            np.bincount(slots, column[slot_word_ids], 1 << _FEATURE_BITS)
            for column in errors.T
        ],
        axis=1,
    )


def _split_words(
    texts: Texts,
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize into words containing a letter. Return word ids, the lowercased vocabulary, rows, starts and ends."""
    words = tokenize_letter_runs(texts.lower())
    word_ids, raw_vocabulary = words.numbered()
    decoded = Texts.of(raw_vocabulary, end=b" ").data.decode(errors="replace").lower()
    vocabulary = pc.split_pattern(
        pa.array([decoded], pa.large_string()), " "
    ).flatten()[:-1]
    has_letters = np.asarray(pc.utf8_is_alpha(vocabulary)).copy()
    non_alpha_ids = np.flatnonzero(~has_letters)
    has_letters[non_alpha_ids] = [
        any(map(str.isalpha, word))
        for word in vocabulary.take(non_alpha_ids).to_pylist()
    ]
    mask = slice(None) if has_letters.all() else has_letters[word_ids]
    return (
        word_ids[mask],
        vocabulary,
        words.rows[mask],
        words.starts[mask],
        words.ends[mask],
    )


def cut_into_runs(column: pa.Array) -> pa.ListArray:
    """Split each text into consecutive runs that cover all of its words."""
    word_ids, vocabulary, rows, _, _ = _split_words(Texts.of(column))
    counts = np.bincount(rows, minlength=len(column))
    starts = np.flatnonzero(
        np.isin(
            concat_ranges(np.zeros_like(counts), counts) % sum(_RUN_WORDS),
            counts_to_offsets(_RUN_WORDS),
        )
    )
    words = vocabulary.take(word_ids).cast(pa.string())
    runs = pa.ListArray.from_arrays(
        np.append(starts, len(words)).astype(np.int32), words
    )
    return group_values_by_row(rows[starts], runs, len(column))


def _build_lexicon(
    vocabulary: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and language-set codes of frequent words, preceded by a sentinel that matches no word."""
    is_frequent = counts >= _LEXICON_MIN_COUNT
    codes = (
        is_frequent * splitmix64_mix(np.arange(1, counts.shape[1] + 1, dtype=np.uint64))
    ).sum(axis=1)
    hashes = Texts.of(vocabulary, end=b" ").words(b" ").hashes()
    frequent_ids = np.flatnonzero(is_frequent.any(axis=1))
    frequent_ids = frequent_ids[np.argsort(hashes[frequent_ids])]
    return np.insert(hashes[frequent_ids], 0, 0), np.insert(codes[frequent_ids], 0, 0)


def train_tagger(
    tags: list[str], runs: pa.ListArray, rng: np.random.Generator
) -> LanguageTagger:
    """Maximise the conditional likelihood of randomly spliced runs with AdaGrad. Every run is used."""
    languages, run_labels = np.unique(np.array(tags, dtype=str), return_inverse=True)
    n_labels = max(len(languages), 1)
    run_sizes = runs.value_lengths().to_numpy().astype(np.int64)
    run_starts = counts_to_offsets(run_sizes)[:-1]
    labels = np.repeat(run_labels, run_sizes)
    encoded = runs.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary
    counts = np.zeros((len(vocabulary), n_labels), np.int32)
    np.add.at(counts, (word_ids, labels), 1)

    weights = np.zeros((1 << _FEATURE_BITS, n_labels), np.float32)
    transitions = np.zeros((n_labels, n_labels))
    tagger = LanguageTagger(
        languages, weights, transitions, *_build_lexicon(vocabulary, counts)
    )
    if n_labels == 1:
        return tagger

    weight_accumulator = np.ones_like(weights)
    transition_accumulator = np.ones_like(transitions)
    runs_per_step = _CHAINS_PER_STEP * _RUNS_PER_CHAIN
    n_samples = (
        max(-(-_EPOCHS * len(runs) // runs_per_step), _MIN_STEPS) * runs_per_step
    )
    for batch in (rng.permutation(n_samples) % len(runs)).reshape(-1, runs_per_step):
        positions = concat_ranges(run_starts[batch], run_sizes[batch])
        lengths = run_sizes[batch].reshape(_CHAINS_PER_STEP, -1).sum(axis=1)
        unique_ids, batch_word_ids = np.unique(word_ids[positions], return_inverse=True)
        features = tagger.features(vocabulary.take(unique_ids))
        targets = labels[positions]
        lattice = Lattice(
            _score_words(weights, features), batch_word_ids, lengths, transitions
        )

        errors = np.zeros((len(unique_ids), n_labels))
        np.add.at(
            errors, batch_word_ids, np.eye(n_labels)[targets] - lattice.marginals()
        )
        transition_starts = np.delete(np.arange(len(targets)), np.cumsum(lengths) - 1)
        transition_gradient = -lattice.expected_transitions().astype(float)
        np.add.at(
            transition_gradient,
            (targets[transition_starts], targets[transition_starts + 1]),
            1,
        )
        _adagrad_step(
            weights,
            weight_accumulator,
            _weight_gradient(features, errors),
            _LEARNING_RATE,
        )
        _adagrad_step(
            transitions, transition_accumulator, transition_gradient, _TRANSITION_RATE
        )
    return tagger


def _adagrad_step(
    params: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    params += learning_rate * gradient / np.sqrt(accumulator)
