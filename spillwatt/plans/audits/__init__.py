"""Audits of the samples, the published files and the load manifest."""
