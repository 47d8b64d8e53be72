"""A taxi-trip warehouse on Spark: monthly loads, quality gates, a star schema and its reports."""

__version__ = "0.1.0"
