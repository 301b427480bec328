"""Models trained on layout 2 orders. Predictions are returned alongside the actual outcomes."""
