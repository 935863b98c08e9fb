"""Marketplace analytics on Spark: audit, star schema, KPI reports and customer segments."""

__version__ = "0.1.0"
