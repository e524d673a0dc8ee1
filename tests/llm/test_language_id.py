import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import lit

from peakcast.llm import queries
from peakcast.llm.crf import Lattice
from peakcast.llm.language_id import (
    fit_language_tagger,
    label_languages,
    load_tagger,
    save_tagger,
)
from peakcast.llm.letters import tokenize_letter_runs
from peakcast.llm.texts import Texts
from peakcast.llm.word_tagger import cut_into_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_are_intact,
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    random_words,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import table, collect_sorted_tuples

LABELED_TEXTS_SCHEMA = "lang string, text string"
# Syllables for three synthetic languages. All three also share the word "la".
SYLLABLES = {
    "aa": ["ka", "mi", "to", "ré"],
    "bb": ["sch", "ung", "ber", "to"],
    "cc": ["жи", "ло", "да", "ст"],
}


def generate_text(rng, lang, n_words):
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return " ".join("la" if rng.random() < 0.2 else word for word in words)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(13)
    rows = [
        (lang, generate_text(rng, lang, 60))
        for lang in ["aa"] * 400 + ["bb"] * 40 + ["cc"] * 20
    ]
    return fit_language_tagger(
        table(
            spark,
            LABELED_TEXTS_SCHEMA,
            [*rows, (None, "kami"), ("dd", None), ("ee", "12 😀")],
        ),
        90,
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 0, 1, 5, 3])
    scores = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    word_ids = rng.integers(6, size=lengths.sum())
    marginals = np.zeros((len(word_ids), 3))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(len(word_ids)), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = np.exp(
            [
                scores[word_ids[positions], p].sum()
                + sum(transitions[pair] for pair in pairwise(p))
                for p in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)

    lattice = Lattice(scores, word_ids, lengths, transitions)
    assert lattice.marginals() == pytest.approx(marginals, abs=1e-5)
    assert lattice.expected_transitions() == pytest.approx(transition_counts, abs=1e-5)


def test_detects_language_switches_and_tags_shared_word_from_context(spark, tagger):
    segment_texts = [
        "Kamiré la rékami mikaré kakami",
        "berung la schber ungsch",
        "жило la ЛОДА стда",
    ]
    text = f"😀 {segment_texts[0]}, 12 {segment_texts[1]}!\n{segment_texts[2]}."
    (row,) = collect_sorted_by_id(label_languages(documents(spark, [text]), tagger))
    assert [
        (segment["lang"], text[segment["start"] : segment["end"]])
        for segment in row["segments"]
    ] == [*zip(SYLLABLES, segment_texts)]
    assert (row["lang_pred"], row["score"]) == ("aa", pytest.approx(5 / 13, abs=0.03))
    assert tagger.languages.tolist() == ["aa", "bb", "cc"]
    assert (tagger.transitions.argmax(axis=1) == np.arange(3)).all()


@pytest.mark.parametrize(
    "alphabet", ["ab 1.", "aé жς\u0301\xa0—«😀世界かカ，。कि\u200c\n7"]
)
def test_tokenization_matches_regex_reference(alphabet):
    rng = random.Random(15)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(300)
    ] + EDGE_CASE_TEXTS[:4]
    words = tokenize_letter_runs(Texts.of(pa.array(texts)))
    word_ids, vocabulary = words.numbered()
    tokens = vocabulary.take(word_ids).cast(pa.string()).to_pylist()
    expected = [
        regex.findall(r"[世界かカ]|[abéжς\u0301कि\u200c]+|one", text or "")
        for text in texts
    ]
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == expected


def test_invalid_utf8_bytes_separate_words():
    # Synthetic input that is deliberately not valid UTF-8.
    words = tokenize_letter_runs(Texts.of(pa.array([b"\x80ab\xe4\xb8cd\xf0"])))
    assert words.numbered()[1].to_pylist() == [b"ab", b"cd"]


def test_unspaced_script_outweighs_a_few_foreign_words(spark):
    rng = random.Random(16)
    unspaced_texts = [
        "".join(rng.choices("山川日月木火水金土，", k=80)) for _ in range(21)
    ]
    rows = [("aa", generate_text(rng, "aa", 60)) for _ in range(20)] + [
        ("zz", text) for text in unspaced_texts[1:]
    ]
    docs = documents(spark, [f"{unspaced_texts[0]}—kami\xa0mika\xa0réka"])
    (row,) = collect_sorted_by_id(
        label_languages(
            docs, fit_language_tagger(table(spark, LABELED_TEXTS_SCHEMA, rows))
        )
    )
    assert row["lang_pred"] == "zz" and row["score"] > 0.9
    assert [(segment["lang"], segment["n_words"]) for segment in row["segments"]][
        1:
    ] == [("aa", 3)]


def test_training_uses_every_word_of_sampled_texts(spark):
    rng = random.Random(17)
    words = {lang: random_words(rng, 700) for lang in ("aa", "bb")}
    runs = cut_into_runs(
        pa.array([" ".join(words["aa"]), None, "12", "one two"])
    ).to_pylist()
    assert [sum(text_runs, []) for text_runs in runs] == [
        words["aa"],
        [],
        [],
        ["one", "two"],
    ]
    fitted_tagger = fit_language_tagger(
        table(
            spark,
            LABELED_TEXTS_SCHEMA,
            [(lang, " ".join(lang_words * 3)) for lang, lang_words in words.items()],
        )
    )
    assert len(fitted_tagger.lexicon) - 1 == len({*words["aa"], *words["bb"]})


def test_long_text_is_classified_without_truncation(spark, tagger):
    rng = random.Random(14)
    text = generate_text(rng, "aa", 20_000) + " " + generate_text(rng, "bb", 30_000)
    (row,) = collect_sorted_by_id(label_languages(documents(spark, [text]), tagger))
    assert (row["lang_pred"], row["score"]) == ("bb", pytest.approx(0.6, abs=0.01))


def test_saved_tagger_handles_edge_case_rows_and_extra_columns(spark, tagger, tmp_path):
    save_tagger(spark, tagger, str(tmp_path / "tagger"))
    docs = with_clashing_columns(edge_case_documents(spark)).withColumn(
        "score", lit("old")
    )
    labeled_df = label_languages(docs, load_tagger(spark, str(tmp_path / "tagger")))
    assert_clashing_columns_are_intact(labeled_df)
    assert collect_sorted_tuples(
        labeled_df.filter("lang_pred = 'und' AND score = 0"), "doc_id"
    ) == [(0,), (1,), (2,), (5,), (None,)]
    assert collect_sorted_tuples(
        labeled_df, "doc_id", "score"
    ) == collect_sorted_tuples(label_languages(docs, tagger), "doc_id", "score")
    assert label_languages(documents(spark, []), tagger).collect() == []


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("aa", "ka")] * 2, ("aa", 1.0))]
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    labeled_df = label_languages(
        documents(spark, ["word", "— 😀"]),
        fit_language_tagger(table(spark, LABELED_TEXTS_SCHEMA, rows)),
    )
    assert [
        (row["lang_pred"], row["score"]) for row in collect_sorted_by_id(labeled_df)
    ] == [expected, ("und", 0.0)]


def test_held_out_accuracy_on_sample_data(spark, sample_folder):
    report = collect_sorted_by_id(queries.document_languages(spark, sample_folder))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in report
    )
    pairs = zip(report, read_sample_table(sample_folder), strict=True)
    assert (
        np.mean(
            [row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]]
        )
        > 0.97
    )
