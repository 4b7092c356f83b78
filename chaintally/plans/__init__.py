"""Fetch plans: which blocks to request, which are still missing and which to retry."""
