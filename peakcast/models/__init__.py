"""Models fitted with ``pyspark.ml``: language identification, lyric topics and the peak-tier classifier."""
