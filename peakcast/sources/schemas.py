"""Explicit schemas for the raw tables. Schema inference is not used.

The first column of each ingested table is an ingestion ID that increases with arrival order: among rows with the same
key, the one with the highest ID is current. Posts are the exception; rows with the same ``post_id`` are duplicates.
"""

from peakcast.columns import AUDIO_FEATURE_SCHEMA

_ARTISTS = "array<struct<name: string>>"

CHART_ENTRIES = (
    "entry_id bigint, chart_id bigint, week_text string, song_id string, song string, performer string, "
    "position int, previous_position int, peak_position int, weeks_on_chart int, instance int, url string"
)
SONG_AUDIO = (
    "audio_id bigint, song_id string, song string, performer string, track_id string, preview_url string, "
    f"genre string, album string, explicit boolean, duration_ms bigint, popularity int, {AUDIO_FEATURE_SCHEMA}"
)
TRACKS = (
    f"fetch_id bigint, track_id string, fetched_at timestamp, name string, artists {_ARTISTS}, "
    "duration_ms bigint, explicit boolean, popularity int"
)
AUDIO_PAYLOADS = "payload_id bigint, track_id string, payload string"
SEARCH_RESULTS = (
    "search_id bigint, query string, "
    f"tracks struct<items: array<struct<id: string, name: string, artists: {_ARTISTS}>>>"
)
PLAYLISTS = (
    "snapshot_id bigint, playlist_id string, chart_id bigint, week date, list_no int, "
    "items array<struct<track: struct<id: string>>>"
)
LYRIC_PAGES = (
    "lyric_id bigint, song string, performer string, lang string, lyrics string"
)
SONG_EDITS = "edit_id bigint, edited_at timestamp, action string, song string, song_id string, lang string, lyrics string"
POSTS = "post_id bigint, ts timestamp, fetched_at timestamp, query string, author_id bigint, lang string, text string"
LEXICON = "token string, kind string, value double"
WORD_FORMS = "token string, is_stop boolean, lemma string"
SUFFIX_RULES = (
    "rule_id bigint, step int, suffix string, replacement string, min_stem int"
)

TABLES = {
    "chart_entries": CHART_ENTRIES,
    "song_audio": SONG_AUDIO,
    "tracks": TRACKS,
    "audio_payloads": AUDIO_PAYLOADS,
    "search_results": SEARCH_RESULTS,
    "playlists": PLAYLISTS,
    "lyric_pages": LYRIC_PAGES,
    "song_edits": SONG_EDITS,
    "posts": POSTS,
    "lexicon": LEXICON,
    "word_forms": WORD_FORMS,
    "suffix_rules": SUFFIX_RULES,
}
