"""Loading and maintaining the history tables."""
