"""Preparation of language-model training text: dedup, filtering, scoring and tokenizing."""
