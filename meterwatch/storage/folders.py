"""Output folders on any Hadoop-compatible file system.

Output is written to a hidden staging path and committed by renaming it. An existing output folder is therefore
complete, and a restarted job skips it. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterwatch.session import map_concurrently

SETTINGS_FILE_NAME = "_SETTINGS"


@dataclass(frozen=True)
class Folder:
    """A file system path and the SparkSession used to access it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _file_system(self):
        return self._given_location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _given_location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _location(self):
        return self._file_system.makeQualified(self._given_location)

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of this folder's committed (non-hidden) entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._location.getParent())
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def publish(self, write: Callable[[Folder], Any]) -> None:
        """Call ``write`` on a staging path, then rename it to this path. Does nothing if this path already exists."""
        if self.exists():
            return
        staging = (
            Folder(self.spark, self._location.getParent().toString())
            / f"_unfinished-{uuid.uuid4().hex}"
        )
        write(staging)
        staging.move_to(self)

    def write_table(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as a Parquet table and read it back."""
        self.publish(lambda staging: df.write.parquet(staging.path))
        return self.read_table(df.schema)

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish several tables under this folder concurrently and return them by name."""
        written = map_concurrently(
            self.spark, lambda name: (self / name).write_table(tables[name]), tables
        )
        return dict(zip(tables, written))

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path)

    def write_note(self, name: str, content: Any) -> None:
        """Publish a small JSON file in this folder."""

        def write_json(staging: Folder) -> None:
            stream = staging._file_system.create(staging._location, False)
            try:
                stream.write(json.dumps(content).encode())
            finally:
                stream.close()

        (self / name).publish(write_json)

    def read_note(self, name: str) -> Any:
        stream = self._file_system.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def claim(self, settings: str) -> None:
        """Record the job's ``settings`` in this folder. Raises if the job is restarted with different settings."""
        self.write_note(SETTINGS_FILE_NAME, settings)
        stored_settings = self.read_note(SETTINGS_FILE_NAME)
        if stored_settings != settings:
            raise ValueError(
                f"the job in {self.path} began with other settings: {stored_settings}"
            )
