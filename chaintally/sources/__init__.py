"""Data sources: stored tables, a chain node, an indexer and the transfer topic."""
