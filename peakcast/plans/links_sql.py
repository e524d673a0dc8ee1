"""DuckDB reference SQL for the song links produced by the lookup recovery job."""

from peakcast.plans.catalog_sql import (
    CATALOG_RESOLUTION,
    RESOLVED_TRACKS,
    TRACK_METADATA,
)
from peakcast.plans.lyrics_sql import ATTACHED_LYRICS, SIMILAR_PAGES
from peakcast.plans.sentiment_sql import LYRIC_SENTIMENT

SONG_LINKS = f"""
WITH searched AS ({CATALOG_RESOLUTION}), closest AS (
    SELECT song, performer, arg_min(lyric_id, match_rank) AS lyric_id
    FROM ({SIMILAR_PAGES})
    WHERE title_similarity >= 0.75
    GROUP BY ALL
), links AS (
    SELECT song, performer, coalesce(r.track_id, c.track_id) AS track_id,
        IF(r.track_id IS NOT NULL, 'response', IF(c.track_id IS NOT NULL, 'catalog', NULL)) AS track_source,
        coalesce(e.lyric_id, s.lyric_id) AS lyric_id,
        IF(e.lyric_id IS NOT NULL, 'exact', IF(s.lyric_id IS NOT NULL, 'similar', NULL)) AS lyric_source
    FROM ({RESOLVED_TRACKS}) r JOIN searched c USING (song, performer)
    JOIN ({ATTACHED_LYRICS}) e USING (song, performer) LEFT JOIN closest s USING (song, performer)
)
SELECT links.*, duration_ms, popularity, lyric_positive, lyric_neutral, lyric_negative, CASE
    WHEN track_source IS NULL OR lyric_source IS NULL THEN 'open'
    WHEN track_source = 'response' AND lyric_source = 'exact' THEN 'found'
    ELSE 'recovered'
END AS status
FROM links LEFT JOIN ({TRACK_METADATA}) USING (track_id) LEFT JOIN ({LYRIC_SENTIMENT}) USING (lyric_id)
"""
