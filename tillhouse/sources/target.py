"""Atomic publishing of multiple Parquet tables.

Spark has no multi-table transactions, and overwriting a table in place exposes partial writes to
readers. Every write therefore goes to a new folder, and a small manifest, written last, lists the
folders that make up the next version:

    target/_versions/000000000007.json
    target/fact_sales/write=20250115T020000-3f9c.../grain=product/part-*.parquet

This module never modifies or deletes published files; `Target.unused_folders` lists the
candidates for cleanup.
"""

import json
from collections.abc import Collection, Iterator, Mapping
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder
from tillhouse.sources.inline import inline_table

_VERSION_GLOB = "_versions/*.json"


class PublishConflict(RuntimeError):
    """Another job published to the target after this draft was started."""


def quarantine_name(table: str) -> str:
    return f"{table}_quarantine"


class Snapshot(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames at one version, isolated from later publishes.

    `notes` holds metadata that the job published with the tables, such as its last batch ID.
    """

    def __init__(
        self, spark: SparkSession, folder: Folder, manifest: Mapping[str, Any]
    ):
        self.spark = spark
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = dict(manifest.get("notes", {}))
        self._tables: dict[str, dict] = dict(manifest.get("tables", {}))
        self._folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self._table(name)["folders"])

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return the folders containing a table's Parquet files, for non-Spark readers."""
        return [self._folder / folder for folder in self._table(name)["folders"]]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._table(name)["schema"])
        if not folders:
            return inline_table(self.spark, schema)
        base_path = self._folder / folders[0].split("/")[0]
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*[self._folder / folder for folder in folders]).select(
            *schema.names
        )

    def _table(self, name: str) -> dict:
        if name not in self:
            raise KeyError(f"no table {name} is published in {self._folder.path}")
        return self._tables[name]


class Draft(Snapshot):
    """Staged changes for the next version, visible only to this draft until `publish`.

    With a `resume_id`, the draft saves a completion marker for each write. If the job fails, a new
    draft with the same version and ID recovers those tables and lists them in `written`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        manifest: Mapping[str, Any],
        resume_id: str | None = None,
    ):
        super().__init__(spark, folder, manifest)
        self.written: set[str] = set()
        self._offered = False
        self._receipts = None
        if resume_id:
            self._receipts = f"_drafts/{self.version + 1}-{quote(resume_id, safe='')}/"
            self._resume()

    def create_empty(self, name: str, schema: StructType) -> None:
        self._record({name: _manifest_entry(schema, [])})

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with `df`."""
        self._record(
            {name: _manifest_entry(df.schema, self._write(name, df, partition_by))}
        )

    def withdraw(self, *names: str) -> None:
        """Drop tables from the next version if they exist, without deleting their files."""
        for name in names:
            self._tables.pop(name, None)

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to the table, creating the table if it does not exist."""
        existing_folders = self._kept_folders(name, df)
        self._record(
            {name: _manifest_entry(df.schema, existing_folders + self._write(name, df))}
        )

    def compact(self, name: str, num_appends: int) -> None:
        """Compact the table's last `num_appends` appends into one write, rebalancing file sizes."""
        folders = self._table(name)["folders"]
        df = self._read(name, folders[-num_appends:]).hint("rebalance")
        self._record(
            {
                name: _manifest_entry(
                    df.schema, folders[:-num_appends] + self._write(name, df)
                )
            }
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str, partition_values: Collection
    ) -> None:
        """Overwrite the partitions in `partition_values` with `df`, leaving the others untouched.

        Values must be numbers, dates or strings that need no path escaping. A listed partition
        with no rows in `df` becomes empty.
        """
        suffixes = tuple(f"/{partition_by}={value}" for value in partition_values)
        retained = [
            path for path in self._kept_folders(name, df) if not path.endswith(suffixes)
        ]
        written = self._write(name, df, partition_by)
        if unexpected := [
            path.rsplit("/")[-1] for path in written if not path.endswith(suffixes)
        ]:
            raise ValueError(
                f"rows for {name} lie outside the replaced partitions: {unexpected}"
            )
        self._record({name: _manifest_entry(df.schema, retained + written)})

    def replace_with_quarantine(
        self,
        name: str,
        df: DataFrame,
        reasons_col: str,
        partition_by: str | None = None,
    ) -> None:
        """Overwrite a table and its quarantine table in one pass.

        Rows with a non-empty `reasons_col` are quarantined.
        """
        folder = self._folder.fresh_name(f"{name}/write=")
        writer = df.withColumn("rejected", size(reasons_col) > 0).write
        writer.partitionBy("rejected", *filter(None, [partition_by])).parquet(
            self._folder / folder
        )
        accepted_folders = self._folder.find(f"{folder}/rejected=false")
        rejected_folders = self._folder.find(f"{folder}/rejected=true")
        self._record(
            {
                name: _manifest_entry(df.drop(reasons_col).schema, accepted_folders),
                quarantine_name(name): _manifest_entry(df.schema, rejected_folders),
            }
        )

    def publish(self) -> Snapshot:
        """Atomically commit all tables and notes as the next version."""
        manifest = {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._tables,
        }
        self._offered = True
        try:
            self._folder.create_text(
                _version_file(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise PublishConflict(f"{exc} was published by another job") from exc
        return Snapshot(self.spark, self._folder, manifest)

    def discard(self) -> None:
        """Abort the draft, deleting only the files written by this instance."""
        if self._offered:
            raise RuntimeError("a draft cannot be discarded after publish")
        self._folder.remove_fresh()

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> list[str]:
        folder = self._folder.fresh_name(f"{name}/write=")
        df.write.parquet(self._folder / folder, partitionBy=partition_by)
        return (
            self._folder.find(f"{folder}/{partition_by}=*")
            if partition_by
            else [folder]
        )

    def _kept_folders(self, name: str, df: DataFrame) -> list[str]:
        if name not in self:
            return []
        schema = StructType.fromJson(self._tables[name]["schema"])
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(f"{name} holds {schema.simpleString()}, not {df.dtypes}")
        return self._tables[name]["folders"]

    def _resume(self) -> None:
        """Recover completed writes from a previous attempt if their folders still exist."""
        for marker_path in self._folder.find(f"{self._receipts}*.json"):
            tables = json.loads(self._folder.read_text(marker_path))
            folders = [
                folder for table in tables.values() for folder in table["folders"]
            ]
            if all(map(self._folder.has, folders)):
                self._tables.update(tables)
                self.written.update(tables)

    def _record(self, tables: dict[str, dict]) -> None:
        if self._receipts:
            marker_path = self._folder.fresh_name(self._receipts, ".json")
            self._folder.create_text(marker_path, json.dumps(tables))
        self._tables.update(tables)
        self.written.update(tables)


class Target:
    """An output folder that a job publishes its tables to. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        if set(str(path)) & set("*?[]{}"):
            raise ValueError(f"Spark would read {path} as a pattern, not as one folder")
        self.spark = spark
        self.folder = Folder(spark, path)

    def published(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest one (empty before the first publish)."""
        return Snapshot(self.spark, self.folder, self._listing(version))

    def draft(self, from_scratch: bool = False, resume_id: str | None = None) -> Draft:
        """Start the next version, inheriting published tables and notes unless `from_scratch`."""
        manifest = self._listing()
        if from_scratch:
            manifest = {"version": manifest.get("version", 0)}
        return Draft(
            self.spark, Folder(self.spark, self.folder.path), manifest, resume_id
        )

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite and publish a single table, then return the published table."""
        draft = self.draft()
        draft.replace(name, df, partition_by)
        return draft.publish()[name]

    def unused_folders(self, versions_kept: int = 2) -> list[str]:
        """Return the write folders not referenced by the latest `versions_kept` versions.

        This includes the unpublished writes of a running job.
        """
        referenced = {
            "/".join(folder.split("/")[:2])
            for name in self.folder.find(_VERSION_GLOB, last=versions_kept)
            for table in json.loads(self.folder.read_text(name))["tables"].values()
            for folder in table["folders"]
        }
        return [
            self.folder / name
            for name in self.folder.find("*/write=*")
            if name not in referenced
        ]

    def _listing(self, version: int | None = None) -> dict[str, Any]:
        paths = (
            [_version_file(version)]
            if version
            else self.folder.find(_VERSION_GLOB, last=1)
        )
        return json.loads(self.folder.read_text(paths[0])) if paths else {}


def _manifest_entry(schema: StructType, folders: list[str]) -> dict:
    return {"schema": schema.jsonValue(), "folders": folders}


def _version_file(version: int) -> str:
    return _VERSION_GLOB.replace("*", f"{version:012d}")
