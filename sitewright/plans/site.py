"""The tables of one old site and one destination, with the run configuration.

Derived frames that several outputs of one job share (closures of the category and menu
trees, first menus, language per article) are built once per ``Site`` and reused.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sitewright.config import DEFAULT_CONFIG, MigrationConfig
from sitewright.session import materialise
from sitewright.sources.destination import Destination
from sitewright.sources.tables import Tables


class Site:
    def __init__(self, spark: SparkSession, root: str, config: MigrationConfig = DEFAULT_CONFIG,
                 destination: str | None = None):
        # the tables that this run and earlier ones wrote
        self.destination = destination and Destination(spark, destination)
        self.spark = spark
        self.root = root
        self.config = config
        self.tables = Tables(spark, root)
        self._memo: dict[str, object] = {}
        self._persisted: list[DataFrame] = []

    def table(self, name: str) -> DataFrame:
        """A source table; tracks include those of the destination."""
        tracks = self.written("tracks") if name == "migration_tracks" else None
        return self.tables[name] if tracks is None else self.tables[name].unionByName(tracks)

    def written(self, name: str) -> DataFrame | None:
        """A table of the destination; None without a destination or if no run has written it."""
        return self.destination and self.destination.read(name)

    def memo(self, key: str, build: Callable[[], object]):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def shared(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Like :meth:`memo`, for a frame several outputs read.

        The many jobs of a run with a destination read the frame from files, so that none of their
        plans repeats how it was derived.  Without a destination it is marked to persist (memory,
        then disk): the first action that needs it fills the cache, and no action runs here."""
        def kept() -> DataFrame:
            if self.destination:
                return materialise(build(), key)
            df = build().persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
            return df
        return self.memo(key, kept)

    def release(self) -> None:
        """Drop the persisted frames of this site."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    def source_table(self, name: str) -> str:
        return self.config.source_table(name)
