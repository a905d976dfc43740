"""Retail sales analytics on Apache Spark.

Raw customer, product, order and order-line feeds are loaded into append-only
bronze tables, normalised and deduplicated into rule-gated silver tables,
checked for cross-table integrity, and summarised into exact-decimal gold
reports.  Every step is a DataFrame transformation that Catalyst plans; only
the ingest and publish steps touch storage.
"""

__version__ = "0.1.0"
