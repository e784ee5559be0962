"""Models for forecasting, baseline estimation, clustering and bond tagging."""
