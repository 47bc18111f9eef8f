"""Screens for sustained retail buying."""
