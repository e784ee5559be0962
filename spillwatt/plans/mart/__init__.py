"""Building, validating and publishing the plant-month mart."""
