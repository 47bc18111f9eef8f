"""Models trained on the daily history: similarity, ticker clusters, regimes and probabilities."""
