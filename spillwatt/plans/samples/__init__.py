"""Sample-level views of the staged data."""
