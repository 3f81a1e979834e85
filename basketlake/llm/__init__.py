"""Operators that prepare a text corpus for language-model training, and the queries that apply them."""
