"""Decode node responses, indexer pages, logs and topic messages into typed transfers."""
