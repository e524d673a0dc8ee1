"""DuckDB SQL for the post queries."""

from peakcast.plans.charts_sql import SONG_SUMMARY
from peakcast.plans.expressions_sql import NOT_SPACE, strip_whitespace, tokens, utc_day

CLEAN_TEXT = rf"""regexp_replace(regexp_replace(regexp_replace(lower(text),
    '(www\.|https?://){NOT_SPACE}+', '', 'g'), '@{NOT_SPACE}+', '', 'g'), '#({NOT_SPACE}+)', '\1', 'g')"""
OPINION = strip_whitespace(
    f"replace(replace(replace({CLEAN_TEXT}, lower(song), ''), lower(performer), ''), '-', '')"
)

DATED_POSTS = f"SELECT DISTINCT *, {utc_day('ts')} AS day FROM posts"

POSTS_BY_WEEK = f"""
SELECT *, day + (7 - (dayofweek(day) + 1) % 7 + unnest([0, 7]))::INT AS week FROM ({DATED_POSTS})
"""

CLEAN_POSTS = f"SELECT DISTINCT post_id, lang, {CLEAN_TEXT} AS clean_text FROM posts"

SONG_REACH = f"""
SELECT query, week, count(DISTINCT author_id) AS n_authors
FROM ({POSTS_BY_WEEK})
WHERE query IS NOT NULL AND author_id IS NOT NULL
GROUP BY ALL
"""


def newest_posts(songs_sql: str, keys: str) -> str:
    """Return SQL that joins each row of ``songs_sql`` to its 100 latest posts. Rows must be unique on ``keys``."""
    return f"""
    SELECT s.*, post_id, ts, p.lang, text,
        row_number() OVER (PARTITION BY {keys} ORDER BY ts DESC, post_id)::INT AS post_rank
    FROM ({songs_sql}) s JOIN ({DATED_POSTS}) p ON query = song || ' ' || performer AND day >= week - 14 AND day < week
    QUALIFY post_rank <= 100
    """


def english_opinions(song_posts_sql: str) -> str:
    """Return SQL for the English rows of ``song_posts_sql``, with ``text`` replaced by its non-empty opinion text."""
    return f"""
    SELECT * FROM (SELECT * REPLACE ({OPINION} AS text) FROM ({song_posts_sql}) WHERE lang = 'en') WHERE text <> ''
    """


TRAINING_POSTS = newest_posts(
    f"SELECT song_id, song, performer, week FROM ({SONG_SUMMARY})", "song_id"
)

NEWEST_SONG_POSTS = f"""
SELECT song_id, post_id, post_rank, ts, week - 14 AS since_date, week AS until_date FROM ({TRAINING_POSTS})
"""

POST_LISTS = f"""
SELECT song_id, count(text) AS n_posts, coalesce(list(text ORDER BY post_rank) FILTER (text IS NOT NULL), []) AS texts
FROM ({SONG_SUMMARY}) LEFT JOIN ({english_opinions(TRAINING_POSTS)}) USING (song_id)
GROUP BY song_id
"""

UNSCORED_COUNTS = f"""
SELECT count(*) AS n_songs, count(*) FILTER (n_posts = 0) AS n_unscored,
    count(*) FILTER (NOT posted) AS n_without_posts, count(*) FILTER (posted AND n_posts = 0) AS n_all_filtered
FROM (SELECT n_posts, song_id IN (SELECT song_id FROM ({TRAINING_POSTS})) AS posted FROM ({POST_LISTS}))
"""


def mentions(songs_sql: str) -> str:
    """Return SQL for the posts that mention each song in ``songs_sql``, which needs a unique ``song_id`` and a ``week``."""
    return rf"""
    WITH song_words AS (
        SELECT song_id, week, len(words) AS n_words, unnest(words) AS word
        FROM (
            SELECT *, list_distinct(regexp_extract_all(lower(song || ' ' || performer), '[\pL\p{{Nd}}]+')) AS words
            FROM ({songs_sql})
        )
    ), post_words AS (
        SELECT post_id, ts, day, unnest(list_distinct(regexp_extract_all(lower(text), '[\pL\p{{Nd}}]+'))) AS word
        FROM ({DATED_POSTS})
    ), rarest AS (
        SELECT song_id, arg_min(word, n_posts) AS word
        FROM song_words JOIN (SELECT word, count(*) AS n_posts FROM post_words GROUP BY word) USING (word)
        GROUP BY song_id
    ), pairs AS MATERIALIZED (
        SELECT song_id, post_id, week, n_words, song_words.word
        FROM rarest JOIN post_words USING (word) JOIN song_words USING (song_id)
    )
    SELECT song_id, post_id, ts, day, week
    FROM pairs JOIN post_words USING (post_id, word)
    GROUP BY song_id, post_id, ts, day, week, n_words
    HAVING count(*) = n_words
    """


MENTIONS = mentions(SONG_SUMMARY)

KEYWORD_MATCHES = f"SELECT song_id, post_id, ts FROM ({MENTIONS}) WHERE day >= week - 14 AND day < week"

_SONGS_BY_ARTIST = f"""
SELECT DISTINCT {{'id': song_id, 'artist': artist}} AS song_id, song, artist AS performer, week
FROM (
    SELECT *, unnest(string_split_regex(performer, ' Featuring | & | X |, | Duet With ')) AS artist
    FROM ({SONG_SUMMARY})
)
WHERE len({tokens("artist")}) > 0
"""

ARTIST_MATCHES = f"""
SELECT m.song_id.id AS song_id, post_id, ts, list_sort(list(m.song_id.artist)) AS artists
FROM ({mentions(_SONGS_BY_ARTIST)}) m
WHERE day >= week - 14 AND day < week
GROUP BY m.song_id.id, post_id, ts
"""


def _index_summary(dated_posts_sql: str) -> str:
    return f"""
    SELECT token, day - ((dayofweek(day) + 1) % 7)::INT AS week_start, count(*) AS n_posts, min(post_id) AS min_post_id,
        max(post_id) AS max_post_id, max(ts) AS last_ts
    FROM (SELECT post_id, ts, day, unnest(list_distinct({tokens("text")})) AS token FROM ({dated_posts_sql}))
    GROUP BY ALL
    """


INDEX_SUMMARY = _index_summary(DATED_POSTS)

_FLOODING_AUTHORS = f"""
SELECT author_id
FROM (SELECT author_id, count(*) AS n_posts FROM ({DATED_POSTS}) WHERE author_id IS NOT NULL GROUP BY author_id)
QUALIFY n_posts * count(*) OVER () > 10 * sum(n_posts) OVER ()
"""

PURGED_INDEX_SUMMARY = _index_summary(
    f"SELECT * FROM ({DATED_POSTS}) ANTI JOIN ({_FLOODING_AUTHORS}) USING (author_id)"
)
