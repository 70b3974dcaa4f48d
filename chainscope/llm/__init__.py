"""Operators for preparing language-model training text: deduplication, filtering, scoring, encoding."""
