"""Operators that clean, score, deduplicate and mix text corpora for model training."""
