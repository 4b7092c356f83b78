"""Warehouse tables: landing, quarantine, canonical transfers, rollups and marts."""
