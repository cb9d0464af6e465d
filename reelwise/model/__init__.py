"""Recommendation model: factor vectors, training, scoring and ranking."""
