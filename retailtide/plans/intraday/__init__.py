"""Analyses of the tick history."""
