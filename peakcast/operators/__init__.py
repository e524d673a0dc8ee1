"""Table operators. Each takes DataFrames and returns a DataFrame, so they compose with ``DataFrame.transform``.

Most are lazy and only build a query plan. Those that need to compute input statistics, read a small word table or
materialize an intermediate result run that step eagerly.
"""
