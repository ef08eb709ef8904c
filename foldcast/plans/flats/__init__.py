"""Flat price forecast: time folds, point-in-time features, three boosted models and their blend."""
