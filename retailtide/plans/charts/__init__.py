"""Chart-ready candles, panels and reports."""
