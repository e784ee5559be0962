"""Shared column expressions for parsing, energy calculations and rounding."""
