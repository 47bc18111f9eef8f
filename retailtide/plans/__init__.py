"""User-facing jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write accept a ``store`` directory and default to a new store in the shared directory.
Jobs that read the raw feed accept a ``landing`` directory of files as an alternative source.
"""
