"""A file-based warehouse with atomic multi-table commits.

Every write goes to a new folder and nothing is overwritten or deleted. A release is a small numbered manifest that
lists the folders making up each table. Readers use the latest release, so a job that fails or is stopped before
publishing leaves only unreferenced files behind.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import asdict, dataclass
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.grids import union_all
from tillhouse.session import TABLE_COMPRESSION, create_scratch_folder
from tillhouse.settings import DEFAULT_SETTINGS
from tillhouse.sources.csv_files import read_written_csv, write_csv
from tillhouse.sources.files import Location
from tillhouse.sources.schemas import to_ddl

RELEASES = "releases"
PART = "part"
COMPACT_AT = 8


class MissingTableError(LookupError):
    """Raised when a required table does not exist in the warehouse."""


class ConcurrentReleaseError(RuntimeError):
    """Raised when another job published first, so this job's changes are based on a stale release."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and its folders, relative to the warehouse root and keyed by partition label."""

    schema: str
    parts: Mapping[str, str]
    format: str = "parquet"


class Warehouse:
    """A snapshot of the latest release at ``root``, plus this instance's writes, staged until :meth:`publish`.

    Table names are paths such as ``mart/sales_cube``, where the first segment is the layer. ``settings`` holds the
    settings used to build the tables and is published with them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self.release = self._newest_release()
        self.settings = DEFAULT_SETTINGS
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, StoredTable] = {}
        if self.release:
            manifest = json.loads(self._release_file(self.release).read_text())
            self.settings = DEFAULT_SETTINGS.overridden(manifest["settings"])
            self.notes = manifest["notes"]
            self._tables = {
                name: StoredTable(**table) for name, table in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def tables(self, layer: str) -> list[str]:
        """Return the names of a layer's tables, without the layer prefix."""
        prefix = f"{layer}/"
        return [name.removeprefix(prefix) for name in self if name.startswith(prefix)]

    def folders(self, name: str) -> dict[str, str]:
        """Return a table's folder paths, keyed by partition label."""
        if name not in self._tables:
            raise MissingTableError(f"The warehouse at {self.root} has no table {name}")
        return {
            label: str(self.root / folder)
            for label, folder in self._tables[name].parts.items()
        }

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        folders = [
            folder
            for label, folder in self.folders(name).items()
            if partitions is None or label in partitions
        ]
        table = self._tables[name]
        if table.format == "csv":
            return read_written_csv(self.spark, folders, table.schema)
        return self.spark.read.schema(table.schema).parquet(*folders)

    def parts_changed_since(self, baseline: Warehouse, name: str) -> list[str]:
        """Return the labels of a table's partitions that were added, removed or rewritten since ``baseline``."""
        return sorted(
            {
                label
                for label, _ in self._parts(name).items()
                ^ baseline._parts(name).items()
            }
        )

    def row_counts(self, *layers: str) -> dict[str, int]:
        """Count the stored rows of every table in the given layers in a single job."""
        names = [f"{layer}/{table}" for layer in layers for table in self.tables(layer)]
        df = union_all(
            self.read(name).select(lit(i).alias("table"))
            for i, name in enumerate(names)
        )
        counts = dict(df.groupBy("table").count().collect())
        return {name: counts.get(i, 0) for i, name in enumerate(names)}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with ``df`` and return the table read back from storage."""
        return self.register(name, to_ddl(dict(df.dtypes)), self._write_whole(name, df))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table as a new partition and return that partition read back from storage."""
        return self.extend(name, to_ddl(dict(df.dtypes)), self._write_whole(name, df))

    def replace_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        labels: Collection[str],
        *,
        gather: bool = True,
    ) -> DataFrame:
        """Replace the partitions in ``labels`` with ``df``, partitioned by ``partition_col``.

        Other partitions keep their existing files.
        """
        retained = {
            label: folder
            for label, folder in self._parts(name).items()
            if label not in labels
        }
        return self.register(
            name,
            to_ddl(dict(df.dtypes)),
            retained | self.write_parts(name, df, partition_col, gather=gather),
        )

    def export(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Replace a table with ``df`` written as CSV and return the table read back from storage."""
        folder = self._new_folder(name)
        write_csv(df, str(self.root / folder), compression=compression)
        self._tables[name] = StoredTable(
            to_ddl(dict(df.dtypes)), {folder: folder}, "csv"
        )
        return self.read(name)

    def export_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        labels: Collection[str] | None = None,
    ) -> None:
        """Replace CSV partitions, like :meth:`replace_parts`. If ``labels`` is None, replace the whole table.

        Only large tables need partitioning, so the files are gzipped.
        """
        folder = self._new_folder(name)
        write_csv(
            df.withColumn(PART, partition_col),
            str(self.root / folder),
            PART,
            compression="gzip",
        )
        retained = (
            {}
            if labels is None
            else {
                label: path
                for label, path in self._parts(name).items()
                if label not in labels
            }
        )
        self._tables[name] = StoredTable(
            to_ddl(dict(df.dtypes)), retained | self._parts_in(folder), "csv"
        )

    def compact(
        self, name: str, merge: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Run tiered compaction on a table's appended partitions.

        Once a tier reaches ``COMPACT_AT`` partitions, ``merge`` them into one partition in the next tier. Both the
        partition count and write amplification therefore grow logarithmically with the number of appends.
        """
        for tier in count():
            candidates = [
                label for label in self._parts(name) if label.count("+") == tier
            ]
            if len(candidates) < COMPACT_AT:
                return
            (folder,) = self._write_whole(name, merge(self.read(name, candidates)))
            retained = {
                label: path
                for label, path in self._parts(name).items()
                if label not in candidates
            }
            self.register(
                name,
                self._tables[name].schema,
                retained | {folder + "+" * (tier + 1): folder},
            )

    def forget(self, layer: str) -> None:
        """Drop a layer's tables from the next release without deleting their files."""
        for table in self.tables(layer):
            del self._tables[f"{layer}/{table}"]

    def write_parts(
        self,
        name: str,
        df: DataFrame,
        partition_col: Column,
        *,
        gather: bool = True,
        order_by: str | None = None,
    ) -> dict[str, str]:
        """Write ``df`` partitioned by ``partition_col`` and return the folders by label, for :meth:`register`.

        ``gather`` rebalances rows by partition value into evenly sized tasks, avoiding a small file per task and
        partition. Partition values must be simple and low-cardinality, such as months. If ``order_by`` is given,
        each file is sorted by that column in ascending order.
        """
        folder = self._new_folder(name)
        df = df.withColumn(PART, partition_col)
        df = df.hint("rebalance", PART) if gather else df
        df = df.sortWithinPartitions(PART, order_by) if order_by else df
        df.write.partitionBy(PART).parquet(
            str(self.root / folder), compression=TABLE_COMPRESSION
        )
        return self._parts_in(folder)

    def register(
        self, name: str, schema: str, partitions: Mapping[str, str]
    ) -> DataFrame:
        """Register existing Parquet folders as a table's full contents and return the table."""
        self._tables[name] = StoredTable(schema, dict(partitions))
        return self.read(name)

    def extend(self, name: str, schema: str, folders: Collection[str]) -> DataFrame:
        """Add existing Parquet folders to a table and return only the added rows."""
        self.register(
            name, schema, self._parts(name) | {folder: folder for folder in folders}
        )
        return self.read(name, folders)

    def publish(self, **notes: Any) -> None:
        """Atomically commit all staged writes. ``notes`` are stored as metadata in this release and later ones."""
        version = self.release + 1
        notes = self.notes | notes
        tables = {name: asdict(table) for name, table in sorted(self._tables.items())}
        tmp_file = self.root / RELEASES / f"_{uuid.uuid4().hex}.json"
        tmp_file.write_text(
            json.dumps(
                {"settings": self.settings.as_json(), "notes": notes, "tables": tables},
                indent=1,
            )
        )
        if not tmp_file.rename_if_free(self._release_file(version)):
            raise ConcurrentReleaseError(
                f"Another job published release {version} of {self.root}; run again"
            )
        self.release, self.notes = version, notes

    def _release_file(self, version: int) -> Location:
        return self.root / RELEASES / f"{version:010d}.json"

    def _newest_release(self) -> int:
        """Find the latest release number by exponential search.

        Releases are numbered without gaps, so a few probes suffice even if a streaming job has published many.
        """
        upper = 1
        while self._release_file(upper).exists():
            upper *= 2
        lower = upper // 2
        return lower + bisect_left(
            range(lower + 1, upper),
            True,
            key=lambda n: not self._release_file(n).exists(),
        )

    def _parts(self, name: str) -> dict[str, str]:
        return dict(self._tables[name].parts) if name in self._tables else {}

    def _parts_in(self, folder: str) -> dict[str, str]:
        return {
            entry.removeprefix(f"{PART}="): f"{folder}/{entry}"
            for entry in (self.root / folder).names()
        }

    def _write_whole(self, name: str, df: DataFrame) -> dict[str, str]:
        folder = self._new_folder(name)
        df.write.parquet(str(self.root / folder), compression=TABLE_COMPRESSION)
        return {folder: folder}

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.release + 1:010d}-{uuid.uuid4().hex[:12]}"


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch space, for results needed only while the application runs."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))
