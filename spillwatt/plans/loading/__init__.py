"""Loading published files into the warehouse."""
