"""Runnable jobs and reports.

Each takes a SparkSession and the raw input directory and returns a DataFrame. Plans that write results also take an
``output_dir``, which defaults to a new subdirectory of the session's shared directory.

The ``.sql`` file next to a plan is an independent reference implementation in DuckDB SQL, and the tests compare
the two results.
"""
