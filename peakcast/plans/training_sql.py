"""DuckDB SQL for the training queries that do not require a fitted model."""

from peakcast.columns import CHART_AUDIO_FEATURES
from peakcast.plans.charts_sql import SONG_SUMMARY
from peakcast.plans.expressions_sql import tier

TRAIN_TEST_SPLIT = f"""
SELECT song_id, IF(('0x' || md5('13579:' || song_id)[:8])::BIGINT / 4294967296 < 0.8, 'train', 'test') AS split
FROM ({SONG_SUMMARY})
"""

ASSEMBLED_FEATURES = f"""
WITH cells AS (
    SELECT song_id, {tier("peak_position")} AS label, unnest({list(CHART_AUDIO_FEATURES)}) AS feature,
        unnest(range({len(CHART_AUDIO_FEATURES)})) AS place,
        unnest([{", ".join(f"{name}::DOUBLE" for name in CHART_AUDIO_FEATURES)}]) AS cell
    FROM ({SONG_SUMMARY})
    WHERE peak_position BETWEEN 1 AND 100
), present AS (
    SELECT *, CASE WHEN isfinite(cell) THEN cell END AS value FROM cells
), fills AS (
    SELECT feature, IF(feature = 'key', -1, coalesce(quantile_disc(value, 0.5), 0)) AS fill
    FROM present GROUP BY feature
)
SELECT song_id, label, list(coalesce(value, fill) ORDER BY place) AS features,
    (count(*) - count(value))::INT AS n_filled
FROM present JOIN fills USING (feature)
GROUP BY song_id, label
"""
