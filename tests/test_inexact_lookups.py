"""Tests for the similarity join and BM25 retrieval against brute force, and for the recovery job that uses both."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr

from peakcast.inputs import SONG_LINKS, Inputs
from peakcast.jobs import recovery, scoring
from peakcast.jobs.training import TrainingRun
from peakcast.operators import retrieval, similarity
from peakcast.operators.lyrics import find_similar_pages
from peakcast.periods import ALL_WEEKS
from peakcast.sources.scratch import materialize
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    configured,
    table,
    collect_sorted_tuples,
)

NAMES_SCHEMA = "title array<string>, credit array<string>"


def spy_on(monkeypatch, module, name):
    """Patch a module function and return a list that records its return values."""
    results, original = [], getattr(module, name)

    def wrapper(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(module, name, wrapper)
    return results


def reference_bm25(queries, docs, k):
    bags = [Counter(words or []) for words in docs]
    doc_freqs = Counter(word for bag in bags for word in bag)
    mean_length = sum(b.total() for b in bags) / len(bags)

    def term_score(word, bag):
        idf = math.log(
            1 + (len(bags) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
        )
        return (
            idf
            * 2.2
            * bag[word]
            / (bag[word] + 1.2 * (0.25 + 0.75 * bag.total() / mean_length))
        )

    results = []
    for query, words in enumerate(set(words or []) for words in queries):
        overlaps = [(doc, words & bag.keys()) for doc, bag in enumerate(bags)]
        hits = [
            (doc, sum(term_score(w, bags[doc]) for w in terms))
            for doc, terms in overlaps
            if 2 * len(terms) >= len(words) > 0
        ]
        hits.sort(key=lambda hit: (-round(hit[1], 6), hit[0]))
        results += [(query, rank, *hit) for rank, hit in enumerate(hits[:k])]
    return results


@pytest.fixture(scope="module")
def links(spark, sample_folder, tmp_path_factory):
    return recovery.recover_failed_lookups(
        spark, sample_folder, str(tmp_path_factory.mktemp("links"))
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(1, 5), Fraction(1)])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(40)
    left, right = (
        [
            (n, *(rng.choices("aaabbcdefgh", k=rng.randrange(7)) for _ in range(2)))
            for n in range(250)
        ]
        for _ in range(2)
    )
    expected = []
    for left_id, *left_tokens in left:
        for right_id, *right_tokens in right:
            (left_title, left_credit), (right_title, right_credit) = map(
                set, left_tokens
            ), map(set, right_tokens)
            title_sim = Fraction(
                len(left_title & right_title), len(left_title | right_title) or 1
            )
            credit_sim = Fraction(
                len(left_credit & right_credit),
                min(len(left_credit), len(right_credit)) or 1,
            )
            if title_sim * credit_sim >= threshold:
                expected.append(
                    (
                        left_id,
                        right_id,
                        float(title_sim),
                        float(credit_sim),
                        float(title_sim * credit_sim),
                    )
                )
    input_dfs = table(
        spark, f"a int, {NAMES_SCHEMA}", [*left, (-1, None, ["a"])]
    ), table(spark, f"b int, {NAMES_SCHEMA}", right)
    assert (
        expected
        and collect_sorted_tuples(similarity.similarity_join(*input_dfs, threshold))
        == expected
    )


def test_skewed_titles_and_artists_do_not_inflate_candidate_pairs(spark, monkeypatch):
    candidates = spy_on(monkeypatch, similarity, "candidate_pairs")
    names = spark.range(6_000).selectExpr(
        "id",
        "IF(id % 3 = 0, array('intro'), array('love', 't' || id)) AS title",
        "IF(id % 3 = 1, array('ana'), array('the', 'c' || id, 'd' || id)) AS credit",
    )
    with configured(spark, NO_BROADCAST):
        pairs = similarity.similarity_join(
            names, names.withColumnRenamed("id", "other")
        )
        assert collect_sorted_tuples(
            pairs.selectExpr("count(*)", "count_if(id = other)")
        ) == [(6_000, 6_000)]
    assert candidates[0].count() == 6_000


def test_find_similar_pages_normalizes_names_and_ranks_matches(spark):
    songs = table(
        spark,
        "song string, performer string",
        [("Ça Ira", "Zoé Featuring Bo"), ("東京", "ゆめ"), ("?", "!")],
    )
    variants = [
        ("IRA, CA (feat. Bo)", "Zoe"),
        ("Ça ira", "zoé"),
        ("Ca Ira Encore", "Bo"),
        ("Ca Ira", "Zoe Other"),
    ]
    variants += [("Ca", "Zoe Other"), ("東京", "ゆめ"), ("?", "!")]
    pages = table(
        spark,
        "lyric_id int, song string, performer string",
        [(n, *row) for n, row in enumerate(variants)],
    )
    ranked = collect_sorted_tuples(
        find_similar_pages(songs, pages), "song", "match_rank", "lyric_id"
    )
    assert ranked == [
        ("Ça Ira", 1, 1),
        ("Ça Ira", 2, 0),
        ("Ça Ira", 3, 2),
        ("Ça Ira", 4, 3),
        ("東京", 1, 5),
    ]
    assert find_similar_pages(songs, pages.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "max_readers", [0, 12, 10_000], ids=["two words", "mixed", "one word"]
)
def test_bm25_search_matches_brute_force(spark, max_readers):
    rng = random.Random(41)
    vocabulary = [f"w{n}" for n in range(60)]

    def random_words():
        return rng.choices(
            vocabulary, [1 / (n + 1) for n in range(60)], k=rng.choice([*range(9), 90])
        )

    docs = [None, *([random_words()] * 15), *(random_words() for _ in range(250))]
    queries = [
        None,
        ["absent"],
        ["absent", "w1"],
        *(random_words() + rng.choice([[], ["absent"]]) for _ in range(120)),
    ]
    results = retrieval.bm25_search(
        table(spark, "query int, words array<string>", enumerate(queries)),
        table(spark, "doc int, words array<string>", enumerate(docs)),
        4,
        max_readers,
    )
    expected = table(
        spark,
        "query int, result_pos int, doc int, score double",
        reference_bm25(queries, docs, 4),
    )
    assert_same_rows(results, expected)


def test_bm25_search_does_not_rescore_skewed_artist_per_query(spark, monkeypatch):
    candidates = spy_on(monkeypatch, retrieval, "tails_with_documents")
    words_expr = "concat(array('t' || id, 'u' || id), IF(id % 3 = 0, array('the', 'big', 'band'), array('the', 'a' || id)))"
    texts = spark.range(6_000).selectExpr("id", f"{words_expr} AS words")
    with configured(spark, NO_BROADCAST):
        results = retrieval.bm25_search(texts.withColumnRenamed("id", "query"), texts)
        assert collect_sorted_tuples(
            results.selectExpr("count(*)", "count_if(result_pos = 0 AND id = query)")
        ) == [(24_000, 6_000)]
    assert candidates[0].count() < 5 * 6_000


def test_document_is_indexed_once_per_word_pair(spark, monkeypatch):
    join_inputs = []
    original_join = retrieval.salted_join
    monkeypatch.setattr(
        retrieval,
        "salted_join",
        lambda *args: join_inputs.append(args[0]) or original_join(*args),
    )
    texts = spark.range(20).selectExpr(
        "id", "transform(sequence(0, 3), n -> 'w' || (id + n) % 20) AS words"
    )
    results = retrieval.bm25_search(
        texts.withColumnRenamed("id", "query"), texts, max_readers=0
    )
    assert collect_sorted_tuples(
        results.selectExpr("count(*)", "count_if(result_pos = 0 AND id = query)")
    ) == [(100, 20)]
    assert join_inputs[0].count() <= 20 * (4 + math.comb(4, 2))


def test_candidate_rows_omit_unqueried_document_words(spark, monkeypatch):
    candidates = spy_on(monkeypatch, retrieval, "tails_with_documents")
    docs = spark.range(50).selectExpr(
        "id", "array('glow', repeat('la', 500) || id) AS words"
    )
    results = retrieval.bm25_search(
        table(spark, "query int, words array<string>", [(1, ["glow"])]), docs, 3
    )
    assert collect_sorted_tuples(results, "result_pos", "id") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]
    assert candidates[0].selectExpr("max(length(string(words)))").first()[0] < 20


def test_bm25_search_returns_no_hits_for_empty_corpus(spark):
    queries = table(spark, "query int, words array<string>", [(1, ["glow"])])
    assert retrieval.bm25_search(
        queries, table(spark, "doc int, words array<string>", [])
    ).isEmpty()


def test_review_queue_lists_unresolved_songs_with_closest_matches(links):
    songs = links.read(SONG_LINKS)
    queue = links.read(recovery.REVIEW_QUEUE)
    assert links.notes["n_songs"].keys() == {"found", "recovered", "open"}
    assert collect_sorted_tuples(queue, "song", "performer") == collect_sorted_tuples(
        songs.filter("status = 'open'"), "song", "performer"
    )
    rows = queue.collect()
    assert all(
        len(song.near_tracks) <= (3 if song.track_id is None else 0) for song in rows
    )
    assert all(
        page.title_similarity < 0.75 and song.lyric_id is None
        for song in rows
        for page in song.near_pages
    )
    assert any(song.near_tracks for song in rows)


def test_recovery_job_is_idempotent(spark, links, sample_folder):
    rerun = recovery.recover_failed_lookups(spark, sample_folder, links.root)
    assert_same_rows(rerun.read(SONG_LINKS), links.read(SONG_LINKS))
    assert rerun.read(recovery.REVIEW_QUEUE).count() == links.notes["n_songs"]["open"]


def test_training_uses_recovered_links(spark, links, sample_folder, store):
    inputs = Inputs(spark, sample_folder, links.root)
    curated = TrainingRun(inputs, store).result("curate_songs").filter("NOT is_fixed")
    pages = links.read(SONG_LINKS).join(
        inputs.pages.selectExpr("lyric_id", "lyrics AS linked_lyrics"), "lyric_id"
    )
    by_source = curated.join(pages, ["song", "performer"], "left").groupBy(
        "lyric_source"
    )
    assert collect_sorted_tuples(
        by_source.agg(expr("every(lyrics = linked_lyrics)"))
    ) == [("exact", True), ("similar", True)]


def test_scoring_uses_recovered_links(spark, links, sample_folder):
    inputs = Inputs(spark, sample_folder, links.root)
    candidates = scoring.get_charted_candidates(inputs, materialize(inputs.history))
    enriched = materialize(scoring.enrich(candidates, inputs, ALL_WEEKS))
    assert not enriched.join(inputs.track_links, "track_id", "left_semi").isEmpty()
    assert not enriched.join(inputs.page_links, "lyric_id", "left_semi").isEmpty()
