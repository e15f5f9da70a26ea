"""Publish multiple Parquet tables atomically.

Parquet has no transactions, so a job never modifies a folder that is visible to readers. It writes new folders
under its target and then commits them by creating a small manifest that lists the folders of every table:

    <target>/<table>/<version>-<random>/part-*.parquet
    <target>/_snapshots/<version>.json

The manifest with the highest version is current. An interrupted job leaves only unreferenced folders, which
readers never see. Nothing is ever overwritten or deleted. A target supports only one writer at a time.

A manifest may also reference external files and folders by fully qualified path. This lets a job append to or
partially update a source table without copying the unchanged data.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from showbill.distributed.threads import parallel_map
from showbill.sources.files import Location

log = logging.getLogger(__name__)

MANIFESTS = "_snapshots"

# Key in `marks` for a stream's last committed batch. Only meaningful together with that stream's checkpoint.
BATCH_MARK = "batch"


@dataclass(frozen=True)
class Snapshot:
    """A published version of a target folder. Version 0 is the initial state, before anything is published.

    `marks` holds the high-water mark of each applied input. `origins` lists the upstream folders, nearest first,
    whose unversioned files hold the logs and the tables that no job has changed.
    """

    spark: SparkSession
    root: str
    version: int = 0
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    schemas: Mapping[str, dict] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)
    origins: Sequence[str] = ()

    @classmethod
    def current(cls, spark: SparkSession, root: str) -> Snapshot:
        """Load the latest snapshot published under `root`."""
        manifest_folder = Location(spark, f"{root}/{MANIFESTS}")
        filenames = manifest_folder.names()
        manifest = (
            json.loads((manifest_folder / filenames[-1]).read_text())
            if filenames
            else {}
        )
        return cls(spark, str(root), **manifest)

    def __contains__(self, table: str) -> bool:
        return table in self.folders

    def read(self, table: str) -> DataFrame:
        return self._read(table, self.paths(table))

    def paths(self, table: str) -> list[str]:
        """Return a table's data paths, resolving relative paths against the root."""
        return [
            folder if ":/" in folder else f"{self.root}/{folder}"
            for folder in self.folders[table]
        ]

    def holding(self, table: str, paths: list[str], schema: StructType) -> Snapshot:
        """Return a copy in which `table` references the given fully qualified paths, for the next publish."""
        schemas = {**self.schemas, table: schema.jsonValue()}
        return dataclasses.replace(
            self, folders={**self.folders, table: paths}, schemas=schemas
        )

    def fed_by(self, source: Snapshot) -> Snapshot:
        """Return a copy that reads its logs and unchanged tables from `source` and its origins."""
        origins = dict.fromkeys(
            [Location(self.spark, source.root).absolute(), *source.origins]
        )
        return dataclasses.replace(self, origins=list(origins))

    def restarted_from(self, source: Snapshot) -> Snapshot:
        """Return a copy reset to `source`. Tables, records and input marks must stay consistent, so all carry over."""
        qualified_source = dataclasses.replace(
            source, root=Location(self.spark, source.root).absolute()
        )
        folders = {table: qualified_source.paths(table) for table in source.folders}
        marks = {
            name: mark for name, mark in source.marks.items() if name != BATCH_MARK
        }
        return dataclasses.replace(
            self.fed_by(source), folders=folders, schemas=source.schemas, marks=marks
        )

    def also_holding(self, other: Snapshot) -> Snapshot:
        """Return a copy that also includes the tables of another snapshot of the same target."""
        folders = {**self.folders, **other.folders}
        schemas = {**self.schemas, **other.schemas}
        return dataclasses.replace(self, folders=folders, schemas=schemas)

    def emptied(self) -> Snapshot:
        """Return an empty snapshot with the same root and version, so nothing carries over to the next publish."""
        return Snapshot(self.spark, self.root, self.version)

    def without(self, *tables: str) -> Snapshot:
        """Return a copy that excludes the given tables from the next publish."""
        retained = {
            name: folders
            for name, folders in self.folders.items()
            if name not in tables
        }
        return dataclasses.replace(self, folders=retained)

    def detach_newest(self, table: str, num_folders: int) -> tuple[Snapshot, DataFrame]:
        """Return a copy without a table's newest folders, plus their rows. Re-appending the rows compacts them."""
        folders = self.folders[table]
        trimmed_snapshot = dataclasses.replace(
            self, folders={**self.folders, table: folders[:-num_folders]}
        )
        return trimmed_snapshot, self._read(table, self.paths(table)[-num_folders:])

    def publish(
        self,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        marks: Mapping[str, int] | None = None,
    ) -> Snapshot:
        """Write the given DataFrames and commit them atomically. Other tables carry over without being rewritten."""
        replace, append = replace or {}, append or {}
        tables = {**replace, **append}
        version = self.version + 1
        new_folders = {
            name: f"{name}/{version:08d}-{uuid.uuid4().hex[:12]}" for name in tables
        }
        parallel_map(
            self.spark,
            lambda name: tables[name].write.parquet(f"{self.root}/{new_folders[name]}"),
            tables,
        )

        retained = {
            name: folders
            for name, folders in self.folders.items()
            if name not in replace
        }
        manifest = {
            "version": version,
            "folders": retained
            | {
                name: [*retained.get(name, []), folder]
                for name, folder in new_folders.items()
            },
            "schemas": {
                **self.schemas,
                **{name: df.schema.jsonValue() for name, df in tables.items()},
            },
            "marks": {**self.marks, **(marks or {})},
            "origins": self.origins,
        }
        Location(
            self.spark, f"{self.root}/{MANIFESTS}/{version:012d}.json"
        ).create_text(json.dumps(manifest))
        log.info(
            "published version %d of %s: %s", version, self.root, ", ".join(tables)
        )
        return Snapshot(self.spark, self.root, **manifest)

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self.schemas[table])).parquet(
            *paths
        )
