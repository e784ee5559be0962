"""Operators that prepare a text corpus for language model training; see this package's README.md."""
