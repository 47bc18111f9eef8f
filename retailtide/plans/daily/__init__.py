"""Analyses of each ticker's daily bars."""
