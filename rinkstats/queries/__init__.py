"""Entry points for every job and report: ``query(spark, data_dir) -> DataFrame``.

The data directory holds the Parquet feeds and the seed tables ``stored_teams``, ``stored_players``
and ``last_update``. It is never written to: a query that runs a job creates a new warehouse in the
session's shared directory and reads its results back from there.
"""
