"""Prices, revenue and plant performance."""
