"""Atomic publishing of multiple tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from chaintally.sources.folders import list_names, make_folder, remove_owned_folder


@dataclass(frozen=True)
class PublishedFolders:
    """Folders under ``path`` that become visible and immutable once their commit marker exists."""

    spark: SparkSession
    path: str

    def folders(self) -> list[str]:
        """Return the published folders, oldest first."""
        markers = sorted(list_names(self.spark, f"{self.path}/published"))
        return [f"{self.path}/{marker.partition('-')[2]}" for marker in markers]

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a staging folder that is published on success and deleted on error."""
        name = uuid.uuid4().hex
        try:
            yield f"{self.path}/{name}"
        except Exception:
            remove_owned_folder(self.spark, f"{self.path}/{name}")
            raise
        make_folder(
            self.spark, f"{self.path}/published/{len(self.folders()) + 1:010}-{name}"
        )
