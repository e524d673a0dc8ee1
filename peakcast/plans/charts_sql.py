"""DuckDB reference SQL for the chart and audio queries."""

from peakcast.plans.expressions_sql import AUDIO_COLUMNS, tier, tier_name

VALIDATED_ENTRIES = r"""
WITH parts AS (
    SELECT *, regexp_extract(week_text, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$', ['m', 'd', 'y']) AS part
    FROM chart_entries
), years AS (
    SELECT *, try_cast(part.y AS INT)
        + CASE WHEN len(part.y) = 4 THEN 0 WHEN try_cast(part.y AS INT) >= 69 THEN 1900 ELSE 2000 END AS full_year
    FROM parts
), dated AS (
    SELECT * EXCLUDE (part, full_year),
        CASE WHEN full_year >= 1900 THEN try_cast(full_year || '-' || part.m || '-' || part.d AS DATE) END AS week
    FROM years
)
SELECT *, CASE
    WHEN week IS NULL THEN 'bad_week'
    WHEN song_id || song || performer IS NULL THEN 'missing_key'
    WHEN coalesce(position, 0) NOT BETWEEN 1 AND 100 THEN 'bad_position'
    WHEN coalesce(weeks_on_chart, 0) < 1 THEN 'bad_weeks'
END AS reason
FROM dated
"""

CHART_HISTORY = f"""
SELECT chart_id, week, song_id, entry_id, song, performer, position, previous_position, peak_position, weeks_on_chart
FROM ({VALIDATED_ENTRIES})
WHERE reason IS NULL
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY chart_id, week, song_id)
"""

CHARTED_SONGS = f"SELECT DISTINCT song, performer FROM ({CHART_HISTORY})"

CHART_QUARANTINE = f"""
SELECT e.entry_id, e.chart_id, e.week_text, e.song_id, coalesce(e.reason, 'superseded') AS reason,
    h.entry_id AS replaced_by
FROM ({VALIDATED_ENTRIES}) e
LEFT JOIN ({CHART_HISTORY}) h
    ON e.reason IS NULL AND e.chart_id = h.chart_id AND e.week = h.week AND e.song_id = h.song_id
WHERE e.entry_id IS DISTINCT FROM h.entry_id
"""

CHART_SNAPSHOT = f"""
SELECT * EXCLUDE (entry_id) FROM ({CHART_HISTORY}) QUALIFY week = max(week) OVER (PARTITION BY chart_id)
"""

CURRENT_AUDIO = f"""
SELECT song_id, audio_id, song, performer, track_id, genre, album, {AUDIO_COLUMNS}
FROM song_audio
WHERE audio_id IN (SELECT max(audio_id) FROM song_audio GROUP BY song_id)
"""

CHART_AUDIO_PERIOD = f"""
SELECT chart_id, week, song_id, song, performer, position, peak_position, weeks_on_chart, genre, album, {AUDIO_COLUMNS}
FROM ({CHART_HISTORY}) h JOIN ({CURRENT_AUDIO}) a USING (song_id, song, performer)
WHERE week BETWEEN DATE '2015-01-01' AND DATE '2019-12-28'
"""

SONG_CAREERS = f"""
SELECT song_id, song, performer, chart_id, weeks_on_chart, week,
    IF(peak_position > 0, peak_position, min(position) OVER (PARTITION BY song_id, song, performer, chart_id))
        AS peak_position,
    arg_min(position, week) FILTER (weeks_on_chart = 1) OVER (PARTITION BY song_id, song, performer, chart_id)
        AS debut_position
FROM ({CHART_HISTORY})
QUALIFY row_number() OVER (PARTITION BY song_id, song, performer ORDER BY weeks_on_chart DESC, week DESC, chart_id) = 1
"""

SONG_SUMMARY = f"""
WITH taken AS ({CHART_AUDIO_PERIOD}),
latest AS (
    SELECT * FROM taken
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY weeks_on_chart DESC, week DESC, chart_id) = 1
), debuts AS (
    SELECT song_id, chart_id, arg_min(position, week) AS debut_position FROM taken WHERE weeks_on_chart = 1 GROUP BY ALL
)
SELECT song_id, chart_id, week, song, performer, peak_position, weeks_on_chart, debut_position, genre, album, {AUDIO_COLUMNS}
FROM latest JOIN debuts USING (song_id, chart_id)
"""

RISING_AT_PEAK = f"""
SELECT chart_id, week, song_id, song, performer, position AS peak_position,
    CASE WHEN previous_position <> 0 THEN previous_position ELSE position END AS debut_position, weeks_on_chart
FROM ({CHART_HISTORY}) h
WHERE (h.peak_position IS NULL OR h.peak_position = 0 OR h.peak_position = position)
    AND (previous_position IS NULL OR previous_position = 0 OR previous_position > position)
"""

TIER_DISTRIBUTION = f"""
SELECT tier, {tier_name("tier")} AS tier_name, n_songs,
    row_number() OVER (ORDER BY n_songs DESC, tier)::INT AS size_rank
FROM (SELECT {tier("peak_position")} AS tier, count(*) AS n_songs FROM ({SONG_SUMMARY}) GROUP BY ALL)
"""

INPUT_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
        replace(replace(lower(column_type), 'integer', 'int'), 'varchar', 'string') AS data_type,
        (SELECT count(*) FROM {table}) AS n_rows, (SELECT count(*) FROM {table}) - n_filled AS n_null
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE n_filled)
    JOIN (DESCRIBE {table}) USING (column_name)
    """ for table in ("chart_entries", "song_audio"))
