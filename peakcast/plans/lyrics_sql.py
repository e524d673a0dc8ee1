"""DuckDB SQL for the lyric page queries."""

from peakcast.plans.catalog_sql import RESOLVED_TRACKS
from peakcast.plans.charts_sql import (
    CHART_HISTORY,
    CHARTED_SONGS,
    CURRENT_AUDIO,
    SONG_SUMMARY,
)
from peakcast.plans.expressions_sql import (
    fold_to_ascii,
    unaccented_tokens,
    strip_whitespace,
    strip_featured_artists,
)

LYRIC_CORPUS = "SELECT lyric_id, song, performer, lang, lyrics FROM lyric_pages"

SONG_PAGES = r"""
SELECT lyric_id, song, performer, lang, regexp_replace(lyrics, '\[.*?\]', '', 'g') AS lyrics
FROM lyric_pages
WHERE performer IS NOT NULL AND lyrics IS NOT NULL AND NOT regexp_matches(
    lower(song), 'track ?list|album art|liner notes|booklet|credits|interview|skit|instrumental|setlist'
)
"""

_LOOKUP_KEYS = f"""{strip_whitespace(f"lower({fold_to_ascii(strip_featured_artists('song'))})")} AS title_key,
    {strip_whitespace(f"lower({fold_to_ascii('performer')})")} AS performer_key"""


def with_lyric_page(songs_sql: str) -> str:
    """Return SQL that left-joins ``songs_sql`` to the lyric pages on normalized title and performer."""
    return f"""
    SELECT s.* EXCLUDE (title_key, performer_key), p.lyric_id, p.lang, p.lyrics
    FROM (SELECT *, {_LOOKUP_KEYS} FROM ({songs_sql})) s
    LEFT JOIN (
        SELECT DISTINCT ON (title_key, performer_key) *
        FROM (SELECT *, {_LOOKUP_KEYS} FROM ({SONG_PAGES}))
        WHERE title_key <> '' AND performer_key <> ''
        ORDER BY lyric_id DESC
    ) p USING (title_key, performer_key)
    """


ATTACHED_LYRICS = with_lyric_page(CHARTED_SONGS)

_NAME_WORDS = f"""list_distinct({unaccented_tokens(strip_featured_artists("song"))}) AS title,
    list_distinct({unaccented_tokens("performer")}) AS credit"""

# Brute-force comparison of all pairs that share a title token; only suitable for small tables.
SIMILAR_PAGES = f"""
WITH songs AS (
    SELECT *, unnest(title) AS word FROM (SELECT song, performer, {_NAME_WORDS} FROM ({CHARTED_SONGS}))
), pages AS (
    SELECT *, unnest(title) AS word FROM (SELECT lyric_id, {_NAME_WORDS} FROM ({SONG_PAGES}))
), pairs AS (
    SELECT song, performer, lyric_id, count(*) AS in_titles, max(len(s.title) + len(p.title)) - count(*) AS of_titles,
        max(len(list_intersect(s.credit, p.credit))) AS in_credits,
        max(least(len(s.credit), len(p.credit))) AS of_credits
    FROM songs s JOIN pages p USING (word)
    GROUP BY song, performer, lyric_id
)
SELECT song, performer, lyric_id, in_titles / of_titles AS title_similarity,
    in_credits / of_credits AS credit_similarity,
    row_number() OVER (
        PARTITION BY song, performer
        ORDER BY in_titles * in_credits / (of_titles * of_credits) DESC, in_titles / of_titles DESC, lyric_id DESC
    )::INT AS match_rank
FROM pairs
WHERE of_credits > 0 AND 2 * in_titles * in_credits >= of_titles * of_credits
"""

SUSPECT_LYRICS = f"""
SELECT lyric_id, song, performer, (len(string_split(lyrics, ' - ')) - 1)::INT AS n_hits
FROM ({SONG_PAGES})
WHERE n_hits > 10
"""

CURATED_SONGS = f"""
WITH fixes AS (
    SELECT DISTINCT ON (song_id) * FROM song_edits WHERE action = 'fix' AND lyrics IS NOT NULL ORDER BY edit_id DESC
)
SELECT song_id, week, s.song, performer, CASE WHEN edit_id IS NULL THEN s.lang ELSE f.lang END AS lang,
    coalesce(f.lyrics, s.lyrics) AS lyrics, edit_id IS NOT NULL AS is_fixed
FROM ({with_lyric_page(SONG_SUMMARY)}) s LEFT JOIN fixes f USING (song_id)
WHERE coalesce(f.lyrics, s.lyrics) IS NOT NULL AND duration_ms IS NOT NULL
    AND NOT EXISTS (SELECT * FROM song_edits e WHERE e.action = 'block' AND e.song = s.song)
"""

EDITED_SONGS = f"""
SELECT s.song_id, song, performer, week, peak_position, count(*) AS n_edits
FROM ({SONG_SUMMARY}) s JOIN song_edits USING (song)
GROUP BY ALL
"""

WORKING_SET = f"""
SELECT song_id, (row_number() OVER (ORDER BY weeks_on_chart DESC, song_id) - 1)::INT AS row_no,
    week, song, performer, weeks_on_chart, peak_position, lyric_id
FROM ({with_lyric_page(SONG_SUMMARY)})
WHERE lyric_id IS NOT NULL
QUALIFY row_no < 2306
"""

LOOKUP_COVERAGE = f"""
WITH flags AS (
    SELECT chart_id, year,
        EXISTS (
            SELECT * FROM ({CURRENT_AUDIO}) a
            WHERE a.song = s.song AND a.performer = s.performer AND duration_ms IS NOT NULL
        ) AS audio,
        track_id IS NOT NULL AS resolved,
        lyric_id IS NOT NULL AS worded,
        EXISTS (SELECT * FROM posts WHERE query = s.song || ' ' || s.performer) AS posted
    FROM (SELECT DISTINCT chart_id, year(week)::INT AS year, song, performer FROM ({CHART_HISTORY})) s
    JOIN ({RESOLVED_TRACKS}) USING (song, performer)
    JOIN ({ATTACHED_LYRICS}) USING (song, performer)
)
SELECT chart_id, year, count(*) AS n_songs, count(*) FILTER (audio) AS n_audio,
    count(*) FILTER (resolved) AS n_resolved,
    count(*) FILTER (worded) AS n_lyrics, count(*) FILTER (posted) AS n_posted,
    count(*) FILTER (audio AND resolved AND worded AND posted) AS n_complete
FROM flags
GROUP BY ALL
"""
