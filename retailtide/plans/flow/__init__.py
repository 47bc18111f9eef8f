"""Retail flow at the quote, basket and market level."""
