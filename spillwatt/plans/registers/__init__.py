"""Plant and company dimensions and their relationships."""
