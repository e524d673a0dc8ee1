"""Tests for lyrics lookup and song curation."""

from peakcast.operators import lyrics
from peakcast.sources import schemas
from tests.support import table, collect_sorted_tuples


def load_lyric_pages(spark, *rows):
    return lyrics.load_lyrics(
        table(spark, schemas.LYRIC_PAGES, [(n, *row) for n, row in enumerate(rows)])
    )


def test_load_lyrics_filters_out_non_song_pages(spark):
    titles = ["Glow", "Glow (TRACK LIST)", "Skittles", None]
    pages = load_lyric_pages(
        spark,
        *((title, "Ana", None, "[Intro]") for title in titles),
        ("Dim", "Ana", "en", None)
    )
    assert collect_sorted_tuples(pages, "song", "lyrics") == [("Glow", "")]


def test_page_with_at_least_eleven_dashes_is_flagged_as_tracklist(spark):
    texts = ["a - " * 10, "a - " * 11, " -" * 21, "[a - b]" * 11]
    pages = load_lyric_pages(spark, *(("S", "P", "en", text) for text in texts))
    assert collect_sorted_tuples(lyrics.find_tracklist_pages(pages)) == [
        (1, "S", "P", 11)
    ]


def test_attach_lyrics_joins_latest_page_on_normalized_names(spark):
    pages = load_lyric_pages(
        spark,
        ("Déjà", "Zoé", "en", "old"),
        (" DEJA (feat. Bo)", "zoe ", "fr", ""),
        ("東京", "Zoé", "en", "other"),
    )
    songs = table(
        spark,
        "song string, performer string",
        [("Déjà", "Zoé"), ("Déjà", "Zoé & Bo"), ("大阪", "Zoé")],
    )
    assert collect_sorted_tuples(lyrics.attach_lyrics(songs, pages)) == [
        ("Déjà", "Zoé", 1, "fr", ""),
        ("Déjà", "Zoé & Bo", None, None, None),
        ("大阪", "Zoé", None, None, None),
    ]


def test_fix_and_block_edits_are_applied_idempotently(spark):
    titles = ["Plain", "Fixed", "Pageless", "Lost", "Blocked", "Silent"]
    rows = [
        {
            "song_id": t,
            "song": t,
            "performer": "Ana",
            "duration_ms": None if t == "Silent" else 1,
        }
        for t in titles
    ]
    songs = table(
        spark,
        "song_id string, week date, song string, performer string, duration_ms long",
        rows,
    )
    pages = load_lyric_pages(
        spark,
        *(
            (title, "Ana", "en", "page")
            for title in ("Plain", "Fixed", "Blocked", "Silent")
        )
    )
    edits = [
        {"action": "fix", "song_id": "Fixed", "lang": "de", "lyrics": "first"},
        {"action": "fix", "song_id": "Fixed", "lyrics": "[kept] second"},
        {"action": "fix", "song_id": "Fixed", "lang": "fr"},
        {"action": "fix", "song_id": "Pageless", "lang": "en", "lyrics": ""},
        {"action": "fix", "song_id": "Blocked", "lyrics": "in vain"},
        {"action": "block", "song": "Blocked"},
        {"action": "block"},
        {"action": "note", "song": "Plain", "song_id": "Plain", "lyrics": "ignored"},
    ]
    for edit_log in (edits, edits * 2):
        edits_df = table(
            spark,
            schemas.SONG_EDITS,
            [{"edit_id": n, **edit} for n, edit in enumerate(edit_log)],
        )
        assert collect_sorted_tuples(
            lyrics.curate_songs(songs, pages, edits_df),
            "song",
            "lang",
            "lyrics",
            "is_fixed",
        ) == [
            ("Fixed", None, "[kept] second", True),
            ("Pageless", "en", "", True),
            ("Plain", "en", "page", False),
        ]
