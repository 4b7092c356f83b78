"""Structured Streaming jobs.

Backfills deliver events weeks late, so no job uses a watermark to drop rows. Every job can be
stopped at any point: Spark replays the uncommitted batch, and batch writes are idempotent.
"""
