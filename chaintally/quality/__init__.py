"""Data quality gates for publishing, and audits of landed data."""
