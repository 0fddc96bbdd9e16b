"""Ingest incoming files in micro-batches, processing each row exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, lit, pmod, shiftright
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.counting import (
    WORD_BITS,
    filter_not_in_bitmap,
    build_id_bitmap,
)
from tillhouse.sources.extracts import deduplicate
from tillhouse.sources.schemas import EXTRACT_COLUMNS, to_ddl, get_primary_key
from tillhouse.sources.warehouse import Warehouse

# IDs follow arrival order, so a batch spans few ID blocks. Assigning blocks round-robin caps the partition count.
BLOCK_BITS = 24
MAX_PARTS = 1024


@dataclass(frozen=True)
class Inbox:
    """A landing directory with a subdirectory per extract (e.g. ``payment``) that completed Parquet files are moved to.

    Without a ``poll_interval`` (e.g. '1 minute'), a job processes the available files and stops.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    poll_interval: str | None = None

    def stream(self, table: str) -> DataFrame:
        """Read an extract as a streaming DataFrame with its declared schema."""
        reader = self.spark.readStream.schema(to_ddl(EXTRACT_COLUMNS[table]))
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            f"{self.folder}/{table}"
        )

    def follow(
        self,
        stream_df: DataFrame,
        root: str,
        job: str,
        process_batch: Callable[[DataFrame, Warehouse], None],
    ) -> StreamingQuery:
        """Start a query that runs ``process_batch`` against the warehouse at ``root``, with one release per batch.

        A batch's writes and its processed IDs are published atomically. After a restart, Spark replays the
        last batch, which is either applied for the first time or contains no new rows.
        """

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            warehouse = Warehouse(batch.sparkSession, root)
            process_batch(batch, warehouse)
            warehouse.publish(**{f"{job}_batch": batch_id})

        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{root}/checkpoints/{job}").start()


def id_partition(column: str, packed_bits: int = 0) -> Column:
    """Return the partition label for an ID, or for a bitmap word index (an ID shifted right by ``packed_bits``)."""
    return pmod(shiftright(column, BLOCK_BITS - packed_bits), lit(MAX_PARTS)).cast(
        "string"
    )


def collect_partition_labels(df: DataFrame, partition_expr: Column) -> list:
    """Collect the distinct values of ``partition_expr`` to the driver. Assumes low cardinality."""
    return [label for (label,) in df.select(partition_expr).distinct().collect()]


def merge_aggregates(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    partition_expr: Column | None = None,
    partitions: Sequence[str] = (),
    *,
    derive: Callable[[DataFrame], DataFrame] = lambda merged_df: merged_df,
) -> None:
    """Aggregate ``df`` with the table's existing rows, add columns with ``derive`` and write the result.

    With ``partition_expr``, only ``partitions`` are read and rewritten, so they must cover every row in ``df``.
    Small tables don't need partitioning.
    """
    labels = None if partition_expr is None else partitions
    if table in warehouse:
        df = warehouse.read(table, labels).select(*df.columns).unionByName(df)
    merged_df = derive(df.groupBy(*keys).agg(*aggregates))
    if partition_expr is None:
        warehouse.write(table, merged_df)
    else:
        warehouse.replace_parts(table, merged_df, partition_expr, partitions)


class ProcessedIdTracker:
    """Filters a batch against a bitmap of the extract IDs that a job has already processed.

    ``unseen`` holds the batch's rows with unprocessed IDs, including duplicates within the batch.
    """

    def __init__(
        self, warehouse: Warehouse, job: str, table: str, batch: DataFrame
    ) -> None:
        self._warehouse, self._batch = warehouse, batch
        self._name = f"state/{job}_{table}_ids"
        self._key = get_primary_key(table)
        self._parts = collect_partition_labels(batch, id_partition(self._key))
        self.unseen = batch
        if self._name in warehouse:
            self.unseen = filter_not_in_bitmap(
                batch, self._key, warehouse.read(self._name, self._parts)
            )

    def new_rows(self) -> DataFrame:
        """Return the unseen rows, deduplicated."""
        return deduplicate(
            self.unseen.select(self._key, *self.unseen.drop(self._key).columns)
        )

    def record(self) -> None:
        """Mark the batch's IDs as processed. ``unseen`` reads the previous snapshot, so it can be used concurrently."""
        bitmap_df = build_id_bitmap(self._batch, self._key)
        aggregates = [bit_or("bits").alias("bits")]
        merge_aggregates(
            self._warehouse,
            self._name,
            bitmap_df,
            ["word"],
            aggregates,
            id_partition("word", WORD_BITS),
            self._parts,
        )
