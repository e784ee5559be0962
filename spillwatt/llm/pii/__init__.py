"""Detect PII in text using fixed patterns and a semi-Markov CRF; ``scan`` is the entry point."""
