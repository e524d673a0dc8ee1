"""Music-chart analytics on Spark: from raw charts, audio, lyrics and posts to weekly shortlists of likely hits."""

__version__ = "0.1.0"
