"""Operators that clean, filter and encode a text corpus for language-model training."""
