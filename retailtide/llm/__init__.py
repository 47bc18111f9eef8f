"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and the names of its input columns. Added columns overwrite input
columns of the same name, and all other columns pass through unchanged. ``queries`` applies the
operators to the tables in a data directory.
"""
