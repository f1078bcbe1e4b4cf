"""A stored table that is replaced as a whole, version by version.

Every version is written to a folder beside the one it replaces and only then noted in the
table's list of versions, so readers and restarts always find a complete table.  A run takes
turns between two folders of its own: storage does not grow with the number of versions, and
nothing that an earlier run wrote is removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version bigint, folder string, stored_at timestamp_ntz"


class CurrentTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        run = uuid.uuid4().hex
        self.folders = [f"{run}-a", f"{run}-b"]
        spark.createDataFrame([], VERSIONS).write.mode("ignore").parquet(f"{self.path}/versions")

    def latest(self, before: int | None = None):
        """The newest version's row in the list of versions (below ``before``), or None."""
        versions = self.spark.read.schema(VERSIONS).parquet(f"{self.path}/versions")
        if before is not None:
            versions = versions.where(F.col("version") < before)
        return versions.orderBy(F.desc("version"), F.desc("stored_at")).first()

    def read(self, before: int | None = None) -> DataFrame | None:
        """The current rows, or those before a version; None when nothing is stored yet."""
        found = self.latest(before)
        return self.spark.read.parquet(f"{self.path}/data/{found.folder}") if found else None

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Store ``rows``, which may read the version before, as the table's new content.

        Storing a version again, as a stream does with a batch it repeats after a failure,
        replaces that version."""
        previous = self.latest(version)
        if version is None:
            version = previous.version + 1 if previous else 0
        folder = next(f for f in self.folders if previous is None or f != previous.folder)
        rows.write.mode("overwrite").parquet(f"{self.path}/data/{folder}")
        (self.spark.createDataFrame([(version, folder, dt.datetime.now())], VERSIONS).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/versions"))
        return self.spark.read.parquet(f"{self.path}/data/{folder}")
