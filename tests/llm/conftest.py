"""Fixtures for the corpus tests."""

import pytest

from tests.support import cluster_behaviour


@pytest.fixture(params=["broadcast", "shuffled"])
def any_lookup_size(request, spark, monkeypatch):
    """Run a test twice: with default settings, and with broadcast joins disabled."""
    if request.param == "broadcast":
        yield
        return
    monkeypatch.setattr("chaintally.llm.joins.MAX_BROADCAST_BYTES", -1)
    with cluster_behaviour(spark):
        yield
