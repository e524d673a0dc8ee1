"""DuckDB SQL for the sentiment queries."""

from peakcast.plans.catalog_sql import CHART_CANDIDATES, PLAYLIST_CANDIDATES
from peakcast.plans.charts_sql import (
    CHART_HISTORY,
    CHARTED_SONGS,
    VALIDATED_ENTRIES,
    SONG_SUMMARY,
)
from peakcast.plans.expressions_sql import AUDIO_COLUMNS, NOT_SPACE, tier, utc_day
from peakcast.plans.lyrics_sql import CURATED_SONGS, SONG_PAGES, with_lyric_page
from peakcast.plans.posts_sql import (
    DATED_POSTS,
    KEYWORD_MATCHES,
    POSTS_BY_WEEK,
    TRAINING_POSTS,
    english_opinions,
    mentions,
    newest_posts,
)

_SHARES = "lyric_positive, lyric_neutral, lyric_negative, post_positive, post_neutral, post_negative"


def _score_texts(texts_sql: str) -> str:
    """Return SQL that adds the sentiment score and bucket of ``text`` to each row of ``texts_sql``."""
    return rf"""
    WITH texts AS MATERIALIZED (SELECT *, row_number() OVER () AS text_no FROM ({texts_sql})),
    tokens AS (
        SELECT text_no, mixed_case, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (
            SELECT text_no, regexp_matches(text, '\p{{Ll}}') AS mixed_case, list_filter(list_transform(
                regexp_extract_all(text, '{NOT_SPACE}+'),
                lambda p: regexp_replace(p, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
            ), lambda p: p <> '') AS pieces
            FROM texts
        )
    ), known AS (
        SELECT *, IF(kind = 'booster', value, 0) AS boost, IF(kind = 'negator', value, 1) AS negate,
            min(place) FILTER (lower(piece) = 'but') OVER (PARTITION BY text_no) AS but_place
        FROM tokens LEFT JOIN lexicon ON token = lower(piece)
    ), valences AS (
        SELECT text_no, kind,
            (value + sign(value) * (IF(mixed_case AND NOT regexp_matches(piece, '\p{{Ll}}'), 0.733, 0)::DOUBLE
                + lag(boost, 1, 0) OVER w + 0.95 * lag(boost, 2, 0) OVER w + 0.9 * lag(boost, 3, 0) OVER w))
            * lag(negate, 1, 1) OVER w * lag(negate, 2, 1) OVER w * lag(negate, 3, 1) OVER w
            * CASE WHEN place < but_place THEN 0.5 WHEN place > but_place THEN 1.5 ELSE 1 END AS valence
        FROM known
        WINDOW w AS (PARTITION BY text_no ORDER BY place)
    ), sums AS (
        SELECT texts.*,
            coalesce(total + sign(total) * 0.292::DOUBLE * least(len(string_split(text, '!')) - 1, 4), 0) AS s
        FROM texts LEFT JOIN (
            SELECT text_no, round(sum(valence), 9) AS total FROM valences WHERE kind = 'valence' GROUP BY text_no
        ) USING (text_no)
    )
    SELECT * EXCLUDE (text_no, s), round(s / sqrt(s * s + 15), 4) AS compound,
        CASE WHEN compound >= 0.5 THEN 'positive' WHEN compound <= -0.5 THEN 'negative' ELSE 'neutral' END AS bucket
    FROM sums
    """


def _sentiment_shares(texts_sql: str, keys: str, prefix: str, count_column: str) -> str:
    """Return SQL for the text count and sentiment percentages per ``keys`` group. Groups without texts are omitted."""
    percentages = ", ".join(
        f"count(*) FILTER (bucket = '{bucket}') / count(*) * 100 AS {prefix}_{bucket}"
        for bucket in ("positive", "neutral", "negative")
    )
    return f"SELECT {keys}, count(*) AS {count_column}, {percentages} FROM ({_score_texts(texts_sql)}) GROUP BY {keys}"


def _english_lines(pages_sql: str, key: str) -> str:
    return rf"""
    SELECT {key}, (generate_subscripts(lines, 1) - 1)::INT AS line_no, unnest(lines) AS text
    FROM (
        SELECT {key}, list_filter(
            string_split_regex(lyrics, '[\n-\r\x1C-\x1E\x{{85}}\x{{2028}}\x{{2029}}]'), lambda line: line <> ''
        ) AS lines
        FROM ({pages_sql})
        WHERE lang = 'en'
    )
    """


POST_SCORES = f"""
SELECT post_id, compound, bucket FROM ({_score_texts("SELECT DISTINCT post_id, text FROM posts WHERE text IS NOT NULL")})
"""

LINE_SCORES = f"""
SELECT lyric_id, line_no, text AS line, compound, bucket FROM ({_score_texts(_english_lines(SONG_PAGES, "lyric_id"))})
"""

_PAGE_SHARES = _sentiment_shares(
    _english_lines(SONG_PAGES, "lyric_id"), "lyric_id", "lyric", "n_lines"
)

LYRIC_SENTIMENT = f"""
SELECT lyric_id, coalesce(COLUMNS('^n_lines|^lyric_[pn]'), 0)
FROM ({SONG_PAGES}) LEFT JOIN ({_PAGE_SHARES}) USING (lyric_id)
WHERE lang = 'en'
"""

_SONG_POST_SHARES = _sentiment_shares(
    english_opinions(TRAINING_POSTS), "song_id", "post", "n_posts"
)

POST_SENTIMENT = f"""
SELECT song_id, coalesce(COLUMNS('^n_posts|^post_'), 0)
FROM ({SONG_SUMMARY}) LEFT JOIN ({_SONG_POST_SHARES}) USING (song_id)
"""

_NEWEST_MENTIONS = f"""
SELECT song_id, song, performer, lang, text
FROM ({KEYWORD_MATCHES}) m JOIN ({DATED_POSTS}) USING (post_id) JOIN ({SONG_SUMMARY}) USING (song_id)
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY m.ts DESC, post_id) <= 100
"""

MENTION_SENTIMENT = f"""
SELECT song_id, coalesce(COLUMNS('^n_posts|^post_'), 0)
FROM ({SONG_SUMMARY})
LEFT JOIN ({_sentiment_shares(english_opinions(_NEWEST_MENTIONS), "song_id", "post", "n_posts")}) USING (song_id)
"""

_WEEKLY_OPINIONS = english_opinions(
    f"SELECT * FROM ({POSTS_BY_WEEK}) JOIN ({CHARTED_SONGS}) ON query = song || ' ' || performer"
)

WEEKLY_POST_SENTIMENT = _sentiment_shares(
    _WEEKLY_OPINIONS, "song, performer, week", "post", "n_posts"
)

_WATCHED_SONGS = (
    f"SELECT DISTINCT song, performer FROM ({VALIDATED_ENTRIES}) WHERE reason IS NULL"
)

_WATCHED_OPINIONS = english_opinions(
    f"SELECT * FROM ({POSTS_BY_WEEK}) JOIN ({_WATCHED_SONGS}) ON query = song || ' ' || performer"
)

WATCHLIST_SENTIMENT = _sentiment_shares(
    _WATCHED_OPINIONS, "song, performer, week", "post", "n_posts"
)

LATENESS_COSTS = f"""
WITH buckets AS (
    SELECT wait_days, song, performer, week, bucket, count(*) AS n_final,
        count(*) FILTER ({utc_day("fetched_at")} - week <= wait_days) AS n_early
    FROM (SELECT *, unnest([0, 1, 3, 7, 14, 28, 42, 56, 70]) AS wait_days FROM ({_score_texts(_WEEKLY_OPINIONS)}))
    GROUP BY ALL
), errors AS (
    SELECT *, abs(n_early / nullif(sum(n_early) OVER w, 0) * 100 - n_final / sum(n_final) OVER w * 100) AS error
    FROM buckets
    WINDOW w AS (PARTITION BY wait_days, song, performer, week)
), windows AS (
    SELECT wait_days, sum(n_final) AS n_final, sum(n_early) AS n_early, max(error) AS shift
    FROM errors
    GROUP BY wait_days, song, performer, week
)
SELECT wait_days, count(*) AS n_windows, count(*) FILTER (n_early < n_final) AS n_incomplete,
    count(*) FILTER (n_early = 0) AS n_empty, sum(n_final)::BIGINT AS n_posts,
    sum(n_final - n_early)::BIGINT AS n_missed, avg(shift) AS mean_shift, max(shift) AS max_shift
FROM windows
GROUP BY wait_days
"""

SENTIMENT_BY_CHART_MOVE = f"""
WITH history AS ({CHART_HISTORY}), moves AS (
    SELECT h.*, coalesce(['up', 'same', 'down'][sign(n.position - h.position) + 2], 'out') AS move
    FROM history h LEFT JOIN history n ON n.chart_id = h.chart_id AND n.week = h.week + 7 AND n.song_id = h.song_id
    WHERE EXISTS (SELECT * FROM history later WHERE later.chart_id = h.chart_id AND later.week = h.week + 7)
)
SELECT chart_id, move, count(*) AS n_entries, count(n_posts) AS n_scored,
    avg(post_positive) AS mean_positive, avg(post_negative) AS mean_negative
FROM moves LEFT JOIN ({WEEKLY_POST_SENTIMENT}) USING (song, performer, week)
GROUP BY ALL
"""

ENRICHED_SONGS = f"""
SELECT song_id, week, song, performer, peak_position, weeks_on_chart, debut_position, {AUDIO_COLUMNS}, {_SHARES}
FROM ({SONG_SUMMARY})
JOIN ({_sentiment_shares(_english_lines(CURATED_SONGS, "song_id"), "song_id", "lyric", "n_lines")}) USING (song_id)
JOIN ({_SONG_POST_SHARES}) USING (song_id)
"""

TIER_FEATURE_PROFILE = f"""
WITH numbers AS (
    SELECT {tier("peak_position")} AS tier, COLUMNS(* EXCLUDE (song_id, week, song, performer, peak_position))::DOUBLE
    FROM ({ENRICHED_SONGS})
), cells AS (
    SELECT tier, feature, CASE WHEN isfinite(cell) THEN cell END AS value
    FROM numbers UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (tier))))
)
SELECT tier, feature, count(value) AS n_values, avg(value) AS mean_value, min(value) AS min_value,
    max(value) AS max_value
FROM cells
GROUP BY ALL
"""

_CANDIDATE_POSTS = newest_posts(
    "SELECT DISTINCT song, performer, week FROM candidates", "song, performer, week"
)

_ENRICHED_WITH_FEATURES = f"""
WITH candidates AS MATERIALIZED (
    SELECT 'chart' AS source, * FROM ({CHART_CANDIDATES}) UNION ALL SELECT 'playlist', * FROM ({PLAYLIST_CANDIDATES})
)
SELECT source, chart_id, week, song_id,
    (row_number() OVER (PARTITION BY source, chart_id, week ORDER BY c.ordinal) - 1)::INT AS ordinal,
    song, performer, n_posts, weeks_on_chart, debut_position, {AUDIO_COLUMNS}, {_SHARES}
FROM ({with_lyric_page("SELECT * FROM candidates")}) c
JOIN ({_PAGE_SHARES}) USING (lyric_id)
JOIN ({_sentiment_shares(english_opinions(_CANDIDATE_POSTS), "song, performer, week", "post", "n_posts")})
    USING (song, performer, week)
"""

ENRICHED_CANDIDATES = f"""
SELECT source, chart_id, week, song_id, ordinal, song, performer, popularity, n_posts, {_SHARES}
FROM ({_ENRICHED_WITH_FEATURES})
"""

FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT unnest(['chart', 'playlist']) AS source, true AS is_train, weeks_on_chart, debut_position, {AUDIO_COLUMNS}, {_SHARES}
    FROM ({ENRICHED_SONGS}) WHERE peak_position BETWEEN 1 AND 100
    UNION ALL
    SELECT source, false, weeks_on_chart, debut_position, {AUDIO_COLUMNS}, {_SHARES}
    FROM ({_ENRICHED_WITH_FEATURES}) WHERE week > DATE '2019-12-28'
), cells AS (
    SELECT source, is_train, feature, CASE WHEN isfinite(cell) THEN cell END AS value,
        CASE WHEN is_train THEN value END AS train, CASE WHEN NOT is_train THEN value END AS scoring
    FROM (SELECT source, is_train, COLUMNS(* EXCLUDE (source, is_train))::DOUBLE FROM sides)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (source, is_train))))
), gaps AS (
    SELECT *, count(train) OVER so_far / nullif(count(train) OVER whole, 0)
        - count(scoring) OVER so_far / nullif(count(scoring) OVER whole, 0) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY source, feature), so_far AS (PARTITION BY source, feature ORDER BY value)
)
SELECT source, feature, count(train) AS n_train, count(scoring) AS n_scoring,
    count(*) FILTER (is_train AND value IS NULL) AS n_train_missing,
    count(*) FILTER (NOT is_train AND value IS NULL) AS n_scoring_missing,
    avg(train) AS mean_train, avg(scoring) AS mean_scoring, max(abs(gap)) AS distance
FROM gaps
GROUP BY ALL
"""

_NAMED_SONGS = f"SELECT *, struct_pack(song, performer) AS song_id, NULL::DATE AS week FROM ({CHARTED_SONGS})"
_NEWEST_MATCHED_OPINIONS = english_opinions(
    "SELECT * FROM found WHERE post_rank <= 100"
)

KEYWORD_POST_SENTIMENT = f"""
WITH song_weeks AS (SELECT DISTINCT song, performer, week FROM ({CHART_HISTORY})), found AS MATERIALIZED (
    SELECT w.*, query, lang, text,
        row_number() OVER (PARTITION BY song, performer, w.week ORDER BY m.ts DESC, post_id) AS post_rank
    FROM ({mentions(_NAMED_SONGS)}) m JOIN ({DATED_POSTS}) USING (post_id)
    JOIN song_weeks w ON song_id = struct_pack(song, performer) AND m.day >= w.week - 14 AND m.day < w.week
), counts AS (
    SELECT song, performer, week, count(*) AS n_found, count(*) - count(query) AS n_feed FROM found GROUP BY ALL
)
SELECT song, performer, week, coalesce(COLUMNS('^n_|^post_'), 0)
FROM song_weeks LEFT JOIN counts USING (song, performer, week)
LEFT JOIN ({_sentiment_shares(_NEWEST_MATCHED_OPINIONS, "song, performer, week", "post", "n_posts")}) USING (song, performer, week)
"""
