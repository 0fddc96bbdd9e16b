"""Helpers for applying vectorised functions to a text column in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
BLOCK_BYTES = 3 << 19
BLOCK_ROWS = 1 << 14
MEMO_BYTES = 1 << 25


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    rows: int = BLOCK_ROWS,
) -> Column:
    """Apply ``func`` to each of the column's :func:`blocks` in an Arrow UDF with SQL type ``return_type``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays([func(block) for block in blocks(texts, rows=rows)])
        pa.default_memory_pool().release_unused()
        return results

    limit_batches(SparkSession.active())
    return arrow_udf(process_batch, return_type)(text.cast("string"))


def limit_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    A task holds several off-heap copies of a batch, which adds hundreds of megabytes at Spark's default size.
    """
    if spark.conf.get(BATCH_OPTION, None) is None:
        spark.conf.set(BATCH_OPTION, BATCH_BYTES)


def blocks(
    texts: pa.Array, size: int = BLOCK_BYTES, rows: int = BLOCK_ROWS
) -> Iterator[pa.Array]:
    """Yield blocks of at most ``rows`` texts and ``size`` bytes, replacing nulls with empty strings.

    Texts are never split, so one larger than ``size`` gets its own block.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets, start = byte_offsets(texts), 0
    while start < len(texts):
        end_by_size = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end_by_size, start + 1), start + rows)
        yield texts[start:end]
        start = end


def byte_offsets(texts: pa.LargeStringArray) -> np.ndarray:
    """Return each text's start offset in the data buffer, followed by the end offset of the last text."""
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def sliding_windows(data: bytes, width: int) -> np.ndarray:
    """Return a zero-copy view of every window of ``width`` bytes (4 or 8) as a little-endian integer."""
    return np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def concat_list_groups(
    lists: pa.LargeListArray, starts: np.ndarray
) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive indices in ``starts``."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(starts), lists.values)


class WordCache:
    """Per-task cache that calls ``compute`` only for uncached words.

    When it exceeds ``MEMO_BYTES``, all words outside the current call are evicted.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        # Build the hash table on the incoming words and probe it with the larger cache to keep the table small.
        matches = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        self._words = pa.concat_arrays([self._words, misses])
        self._values = pa.concat_arrays([self._values, self._compute(misses)])
        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > MEMO_BYTES:
            self._words, self._values = encoded.dictionary, values
        return values.take(encoded.indices)
