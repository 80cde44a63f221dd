"""Tables on plain Parquet that are replaced as a whole, in one step.

A table folder holds one folder per version and, in ``_versions``, one small file for each
finished version that names its folder:

    <table>/_versions/00000007    text: the name of the data folder
    <table>/data-7-1f0c...        the rows of version 7

The file is made after all rows are written, and making it is the switch: readers take the
highest number, so they see the old table or the new one, never a part.  A failed write leaves
the old table.  Of two writers that start from one version only the first can finish, as a
file of that number can be made only once.  Old versions stay, for readers that still use them.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

VERSIONS = "_versions"


class ConcurrentWrite(RuntimeError):
    """Another writer has replaced the table since it was read."""


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def version(self) -> int:
        """The number of the current version, 0 before the first one."""
        notes = self._path(f"{self.folder}/{VERSIONS}")
        if not self._files.exists(notes):
            return 0
        return max((int(status.getPath().getName()) for status in self._files.listStatus(notes)), default=0)

    def _note(self, version: int):
        return self._path(f"{self.folder}/{VERSIONS}/{version:08d}")

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows of a version, by default the current one; None before the first one."""
        version = self.version() if version is None else version
        if version == 0:
            return None
        note = self._files.open(self._note(version))
        try:
            return self.spark.read.parquet(f"{self.folder}/{note.readUTF()}")
        finally:
            note.close()

    def replace(self, rows: DataFrame, read_version: int) -> DataFrame:
        """Makes ``rows`` the table that follows ``read_version`` and returns it."""
        name = f"data-{read_version + 1}-{uuid.uuid4().hex[:12]}"
        rows.write.mode("errorifexists").parquet(f"{self.folder}/{name}")
        try:
            note = self._files.create(self._note(read_version + 1), False)
        except Py4JJavaError as error:
            if self.version() > read_version:
                raise ConcurrentWrite(f"{self.folder} is past version {read_version}") from error
            raise
        note.writeUTF(name)
        note.close()
        return self.spark.read.parquet(f"{self.folder}/{name}")
