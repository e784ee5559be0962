"""Runnable jobs, grouped by subject area.

Every job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that
write a table also take ``warehouse``, the output directory; if it is omitted, they use a temporary
warehouse that lasts for the lifetime of the application. The ``.sql`` files next to the jobs are
independent implementations of the same results (see :mod:`spillwatt.crosscheck`).
"""
