"""Wind and solar curtailment analytics on Spark, from published CSV files to credit exposure."""

__version__ = "0.1.0"
