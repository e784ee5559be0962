"""Warehouse layout and load steps: raw files, staging, marts and the report."""
