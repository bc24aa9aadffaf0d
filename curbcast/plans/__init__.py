"""Runnable jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write tables or models also take ``output_dir``; see ``curbcast.sources.workspace``. Most job
modules have a matching ``*_sql`` module with the reference SQL queries used by the tests.
"""
