"""DuckDB reference SQL for the catalog and candidate queries."""

from peakcast.columns import AUDIO_FEATURE_TYPES
from peakcast.plans.charts_sql import CHART_HISTORY, CHARTED_SONGS, RISING_AT_PEAK
from peakcast.plans.expressions_sql import (
    AUDIO_COLUMNS,
    fold_to_ascii,
    names,
    normalize_title,
    unaccented_tokens,
    tier,
    utc_day,
    strip_featured_artists,
)


def _extract_feature(name: str, dtype: str) -> str:
    json_types = (
        "'BIGINT', 'UBIGINT'" if dtype == "int" else "'BIGINT', 'UBIGINT', 'DOUBLE'"
    )
    path = f"'$[0].{name}'"
    return f"IF(json_type(payload, {path}) IN ({json_types}), try_cast(payload ->> {path} AS {dtype}), NULL) AS {name}"


def _match_key(text: str) -> str:
    return f"nullif(lower(strip_accents({normalize_title(text)})), '')"


def _first_matching_hit(hits_sql: str, match_condition: str) -> str:
    return f"""
    WITH songs AS ({SEARCH_QUERIES}), passing AS (
        SELECT song, performer, arg_min(track_id, result_pos) AS track_id, min(result_pos) AS result_pos
        FROM songs s JOIN ({hits_sql}) c ON c.query = s.track_query
        WHERE {match_condition}
        GROUP BY ALL
    )
    SELECT song, performer, track_id, result_pos FROM songs LEFT JOIN passing USING (song, performer)
    """


def _match_to_chart(tracks_sql: str, markers: str, title_condition: str) -> str:
    return f"""
    WITH titled AS (
        SELECT chart_id, week, track_id, list_rank, {strip_featured_artists("name", markers)} AS song, performer
        FROM ({tracks_sql}) JOIN ({TRACK_METADATA}) USING (track_id)
        WHERE name IS NOT NULL AND performer IS NOT NULL
    )
    SELECT t.chart_id, t.week, track_id, list_rank, t.song, coalesce(h.performer, t.performer) AS performer,
        h.song_id AS chart_song_id, position
    FROM (SELECT *, {normalize_title("song")} AS norm_title FROM titled) t
    LEFT JOIN ({CHART_HISTORY}) h
        ON t.chart_id = h.chart_id AND t.week = h.week AND {title_condition} AND contains(h.performer, t.performer)
    QUALIFY row_number() OVER (PARTITION BY t.chart_id, t.week, track_id ORDER BY position DESC, h.song_id DESC) = 1
    """


def _select_candidates(matches_sql: str) -> str:
    return f"""
    WITH staying AS (
        SELECT m.*, m.song || m.performer AS song_id, r.peak_position, r.weeks_on_chart, r.debut_position
        FROM ({matches_sql}) m
        LEFT JOIN ({RISING_AT_PEAK}) r ON m.chart_id = r.chart_id AND m.week = r.week AND m.chart_song_id = r.song_id
        WHERE m.chart_song_id IS NULL OR r.song_id IS NOT NULL
        QUALIFY list_rank = min(list_rank) OVER (PARTITION BY m.chart_id, m.week, m.song || m.performer)
    )
    SELECT chart_id, week, song_id,
        (row_number() OVER (PARTITION BY chart_id, week ORDER BY list_rank) - 1)::INT AS ordinal,
        track_id, chart_song_id, song, staying.performer, peak_position, weeks_on_chart, {AUDIO_COLUMNS}, debut_position
    FROM staying JOIN ({TRACK_METADATA}) USING (track_id) LEFT JOIN ({AUDIO_FEATURES}) USING (track_id)
    """


TRACK_METADATA = f"""
SELECT track_id, name, {names("t.artists")} AS artists, {names("t.artists")}[1] AS performer,
    explicit, duration_ms, popularity
FROM tracks t
WHERE fetch_id IN (SELECT max(fetch_id) FROM tracks GROUP BY track_id)
"""

AUDIO_FEATURES = f"""
WITH readable AS MATERIALIZED (
    SELECT * FROM audio_payloads
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' END
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY track_id)
)
SELECT track_id, payload_id, {", ".join(_extract_feature(name, dtype) for name, dtype in AUDIO_FEATURE_TYPES.items())}
FROM readable
"""

UNREADABLE_PAYLOADS = f"""
SELECT *, track_id IN (SELECT track_id FROM ({AUDIO_FEATURES})) AS is_recovered
FROM audio_payloads
WHERE CASE WHEN json_valid(payload) THEN json_type(payload) <> 'ARRAY' ELSE true END
"""

TITLE_FORMS = f"""
SELECT track_id, {strip_featured_artists("name")} AS short_title, {strip_featured_artists("name", "feat")} AS feat_title,
    {normalize_title("name")} AS norm_title, {fold_to_ascii("name")} AS ascii_title
FROM ({TRACK_METADATA})
"""

PLAYLIST_TRACKS = """
SELECT chart_id, week, item.track.id AS track_id, list_no, (place - 1)::INT AS item_pos
FROM (
    SELECT chart_id, week, list_no, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM playlists
    WHERE snapshot_id IN (SELECT max(snapshot_id) FROM playlists GROUP BY chart_id, week, list_no)
)
WHERE item.track.id IS NOT NULL
"""

PLAYLIST_UNION = f"""
SELECT *, (row_number() OVER (PARTITION BY chart_id, week ORDER BY list_no, item_pos) - 1)::INT AS list_rank
FROM (SELECT DISTINCT ON (chart_id, week, track_id) * FROM ({PLAYLIST_TRACKS}) ORDER BY list_no, item_pos)
"""

SEARCH_CANDIDATES = f"""
SELECT query, (place - 1)::INT AS result_pos, item.id AS track_id, item.name AS name, {names("item.artists")} AS artists
FROM (
    SELECT query, unnest(s.tracks.items) AS item, generate_subscripts(s.tracks.items, 1) AS place
    FROM search_results s
    WHERE search_id IN (SELECT max(search_id) FROM search_results GROUP BY query)
)
WHERE item.id IS NOT NULL
"""

SEARCH_QUERIES = f"""
SELECT song, performer, artists,
    song || ' ' || CASE WHEN len(artists) > 1 THEN array_to_string(artists, ' ') ELSE performer END AS track_query,
    song || ' ' || performer AS post_query
FROM (
    SELECT *, list_transform(
        string_split_regex(performer, ' Featuring | & | X |, | Duet With '), lambda piece: {normalize_title("piece")}
    ) AS artists
    FROM ({CHARTED_SONGS})
)
"""

_HIT_MATCH_CONDITION = f"""
    (contains({normalize_title("name")}, song) OR contains(song, {normalize_title("name")}))
    AND (list_has_any(s.artists, list_transform(c.artists, lambda artist: {fold_to_ascii("artist")}))
        OR {normalize_title(fold_to_ascii("c.artists[1]"))} = {normalize_title("performer")})
"""

RESOLVED_TRACKS = _first_matching_hit(SEARCH_CANDIDATES, _HIT_MATCH_CONDITION)

# Brute-force scoring of every query-track pair that shares a token; only suitable for small tables.
CATALOG_HITS = f"""
WITH described AS (
    SELECT track_id, {unaccented_tokens("concat_ws(' ', name, array_to_string(artists, ' '))")} AS words
    FROM ({TRACK_METADATA})
), totals AS (
    SELECT count(*) AS n_tracks, avg(len(words)) AS mean_length FROM described
), held AS (
    SELECT track_id, n_words, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT track_id, len(words) AS n_words, unnest(words) AS word FROM described)
    GROUP BY track_id, n_words, word
), asked AS (
    SELECT query, len(words) AS n_asked, unnest(words) AS word
    FROM (SELECT query, list_distinct({unaccented_tokens("query")}) AS words FROM (
        SELECT DISTINCT track_query AS query FROM ({SEARCH_QUERIES})
    ))
), scored AS (
    SELECT query, track_id, sum(
        ln(1 + (n_tracks - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * n_words / mean_length))
    ) AS score
    FROM asked JOIN held USING (word), totals
    GROUP BY query, track_id, n_asked
    HAVING 2 * count(*) >= n_asked
)
SELECT query, (row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, track_id) - 1)::INT AS result_pos,
    track_id, score
FROM scored
QUALIFY result_pos < 10
"""

CATALOG_RESOLUTION = _first_matching_hit(
    f"SELECT h.*, name, artists FROM ({CATALOG_HITS}) h JOIN ({TRACK_METADATA}) USING (track_id)",
    _HIT_MATCH_CONDITION,
)

TRACKS_AS_OF = f"""
WITH listed AS (
    SELECT 'chart' AS source, chart_id, week, track_id
    FROM ({CHART_HISTORY}) JOIN ({RESOLVED_TRACKS}) USING (song, performer)
    WHERE track_id IS NOT NULL
    UNION
    SELECT 'playlist', chart_id, week, track_id FROM ({PLAYLIST_UNION})
), known AS (
    SELECT l.*, count(fetch_id) AS n_known, max(fetch_id) AS fetch_id
    FROM listed l LEFT JOIN tracks t ON t.track_id = l.track_id AND {utc_day("fetched_at")} <= week
    GROUP BY ALL
)
SELECT known.*, t.fetched_at, t.name, {names("t.artists")}[1] AS performer, t.explicit, t.duration_ms, t.popularity,
    today.popularity AS current_popularity
FROM known LEFT JOIN tracks t USING (fetch_id) LEFT JOIN ({TRACK_METADATA}) today ON today.track_id = known.track_id
"""

_SYMMETRIC_HIT_MATCH_CONDITION = f"""
    (contains({_match_key("name")}, {_match_key("song")}) OR contains({_match_key("song")}, {_match_key("name")}))
    AND (list_has_any(
            list_transform(s.artists, lambda artist: {_match_key("artist")}),
            list_transform(c.artists, lambda artist: {_match_key("artist")}))
        OR {_match_key("c.artists[1]")} = {_match_key("performer")})
"""

_SYMMETRIC_TRACKS = _first_matching_hit(
    SEARCH_CANDIDATES, _SYMMETRIC_HIT_MATCH_CONDITION
)

SYMMETRIC_RESOLUTION = f"""
SELECT s.*, CASE
    WHEN s.track_id IS NOT DISTINCT FROM r.track_id THEN 'same'
    WHEN r.track_id IS NULL THEN 'gained'
    WHEN s.track_id IS NULL THEN 'lost'
    ELSE 'changed'
END AS outcome
FROM ({_SYMMETRIC_TRACKS}) s JOIN ({RESOLVED_TRACKS}) r USING (song, performer)
"""

SONG_IDENTITY_GROUPS = f"""
WITH RECURSIVE history AS ({CHART_HISTORY}),
held AS (
    SELECT song_id, track_id FROM song_audio WHERE song_id IN (SELECT song_id FROM history)
    UNION
    SELECT song_id, track_id FROM history JOIN ({RESOLVED_TRACKS}) USING (song, performer)
), links AS (
    SELECT DISTINCT a.song_id, b.song_id AS other FROM held a JOIN held b USING (track_id)
), reached AS (
    SELECT DISTINCT song_id, song_id AS other FROM history
    UNION
    SELECT reached.song_id, links.other FROM reached JOIN links ON reached.other = links.song_id
)
SELECT song_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY song_id
"""

CHART_TRACKS = f"""
SELECT chart_id, week, track_id,
    (row_number() OVER (PARTITION BY chart_id, week ORDER BY min(place)) - 1)::INT AS list_rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY chart_id, week ORDER BY position, song_id) AS place FROM ({CHART_HISTORY})
) JOIN ({RESOLVED_TRACKS}) USING (song, performer)
WHERE track_id IS NOT NULL
GROUP BY chart_id, week, track_id
"""

CONTAINED_TITLE_MATCHES = _match_to_chart(
    CHART_TRACKS, "feat|with", "contains(t.norm_title, h.song)"
)
EXACT_TITLE_MATCHES = _match_to_chart(PLAYLIST_UNION, "feat", "t.song = h.song")
CHART_CANDIDATES = _select_candidates(CONTAINED_TITLE_MATCHES)
PLAYLIST_CANDIDATES = _select_candidates(EXACT_TITLE_MATCHES)

_LAST_FETCH_DAY = f"(SELECT {utc_day('max(fetched_at)')} FROM posts)"

CURRENT_CANDIDATES = f"""
SELECT * REPLACE ({_LAST_FETCH_DAY} AS week)
FROM ({CHART_CANDIDATES})
SEMI JOIN (
    SELECT chart_id, max(week) AS week FROM ({CHART_HISTORY}) WHERE week <= {_LAST_FETCH_DAY} GROUP BY chart_id
) USING (chart_id, week)
"""

TRACK_OUTCOMES = f"""
WITH listed AS (
    SELECT chart_id, track_id, min(week) AS first_listed FROM ({EXACT_TITLE_MATCHES}) GROUP BY ALL
), followed AS (
    SELECT l.chart_id, track_id, first_listed, min(week) AS first_charted,
        (min(week) - first_listed)::INT AS lead_days, min(position) FILTER (week > first_listed) AS later_peak,
        first(week ORDER BY position, week) FILTER (week > first_listed) AS later_peak_week
    FROM listed l JOIN ({TRACK_METADATA}) t USING (track_id) JOIN ({TITLE_FORMS}) USING (track_id)
    LEFT JOIN ({CHART_HISTORY}) h
        ON h.chart_id = l.chart_id AND h.song = feat_title AND contains(h.performer, t.performer)
    GROUP BY l.chart_id, track_id, first_listed
)
SELECT *, {tier("later_peak")} AS later_tier FROM followed
"""
