"""Ingestion, warehousing and analytics for the transfers of an ERC-20 token, on Apache Spark."""

__version__ = "0.1.0"
