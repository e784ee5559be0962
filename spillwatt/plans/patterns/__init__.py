"""Curtailment patterns across time, locations and affected entities."""
