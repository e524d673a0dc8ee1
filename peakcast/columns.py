"""Key and feature column names shared across the library."""

# Identifies a run, i.e. one weekly edition of a chart. Shortlists are generated per run.
RUN_KEY = ("chart_id", "week")
CHART_ROW_KEY = ("chart_id", "week", "song_id")
SONG_PERFORMER_KEY = ("song", "performer")

TRACK_METADATA_COLUMNS = ("explicit", "duration_ms", "popularity")
AUDIO_FEATURE_TYPES = {
    "danceability": "double",
    "energy": "double",
    "key": "int",
    "loudness": "double",
    "mode": "int",
    "speechiness": "double",
    "acousticness": "double",
    "instrumentalness": "double",
    "liveness": "double",
    "valence": "double",
    "tempo": "double",
    "time_signature": "int",
}
AUDIO_FEATURES = tuple(AUDIO_FEATURE_TYPES)
AUDIO_FEATURE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in AUDIO_FEATURE_TYPES.items()
)
CONTINUOUS_AUDIO_FEATURES = tuple(
    name for name, dtype in AUDIO_FEATURE_TYPES.items() if dtype == "double"
)
TRACK_FEATURES = (*TRACK_METADATA_COLUMNS, *AUDIO_FEATURES)

SENTIMENT_BUCKETS = ("positive", "neutral", "negative")
LYRIC_SHARE_COLUMNS = tuple(f"lyric_{bucket}" for bucket in SENTIMENT_BUCKETS)
POST_SHARE_COLUMNS = tuple(f"post_{bucket}" for bucket in SENTIMENT_BUCKETS)

N_TOPICS = 10
TOPIC_WEIGHT_COLUMNS = tuple(f"topic_{topic}" for topic in range(N_TOPICS))

CHART_AUDIO_FEATURES = ("weeks_on_chart", *TRACK_FEATURES, "debut_position")
ENRICHED_FEATURES = (*CHART_AUDIO_FEATURES, *LYRIC_SHARE_COLUMNS, *POST_SHARE_COLUMNS)
MODEL_FEATURES = (*ENRICHED_FEATURES, *TOPIC_WEIGHT_COLUMNS)
FEATURE_GROUPS = {
    "chart": ("weeks_on_chart", "debut_position"),
    "audio": TRACK_FEATURES,
    "lyric": LYRIC_SHARE_COLUMNS,
    "post": POST_SHARE_COLUMNS,
    "topic": TOPIC_WEIGHT_COLUMNS,
}
