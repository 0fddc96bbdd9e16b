"""Context-triggered piecewise hashing (Kornblum, 2006): short fuzzy hashes that are similar for similar texts.

A rolling hash over the last seven bytes determines chunk boundaries, so an edit only affects nearby boundaries. Each
chunk maps to one signature character. A fingerprint has the format 'SIZE:FINE:COARSE': the mean chunk size, which
scales with text length, followed by the signatures at that size and at twice that size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, length, levenshtein, lit, split, when

from tillhouse.llm.texts import map_texts, sliding_windows, to_utf8_bytes

ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8
)
# The chunk size targets up to CHUNKS chunks. For repetitive texts it is adjusted to keep the count within bounds.
CHUNKS, MIN_CHUNKS, MAX_CHUNKS = 64, 16, 128
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MAX_HASH = np.iinfo(np.uint64).max
HASH_BATCH_BYTES = 1 << 18


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return one ``doc_id`` and ``fingerprint`` per input row, including duplicate rows and null ids."""
    return documents.select("doc_id", piecewise_hash(col("text")).alias("fingerprint"))


def piecewise_hash(text: Column) -> Column:
    """Compute the fingerprint of the full text, always under 300 characters. Null or empty text returns '1::'."""
    return map_texts(
        text,
        lambda texts: pa.array(map(_fingerprint, to_utf8_bytes(texts)), pa.string()),
        "string",
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return a score in [0, 1]: 1 minus the signatures' normalized edit distance at the smallest common chunk size.

    Identical fingerprints score 1. Nulls score 0, as do incomparable chunk sizes (more than a factor of two apart).
    """
    left_parts = split(left, ":")
    right_parts = split(right, ":")
    ratio = left_parts[0].cast("long") / right_parts[0].cast("long")
    left_sig = when(ratio < 1, left_parts[2]).otherwise(left_parts[1])
    right_sig = when(ratio > 1, right_parts[2]).otherwise(right_parts[1])
    distance = levenshtein(left_sig, right_sig) / greatest(
        length(left_sig), length(right_sig), lit(1)
    )
    return (
        when(left == right, 1.0)
        .when(ratio.between(0.5, 2), 1 - distance)
        .otherwise(0.0)
    )


def _fingerprint(data: bytes) -> str:
    if not data:
        return "1::"
    level = ((len(data) - 1) // CHUNKS).bit_length()
    boundaries = _find_chunk_boundaries(data, level)
    while len(fine_signature := _signature(*boundaries, level)) < MIN_CHUNKS and level:
        level -= 1
        boundaries = _find_chunk_boundaries(data, level)
    while len(fine_signature) > MAX_CHUNKS:
        level += 1
        fine_signature = _signature(*boundaries, level)
    return f"{1 << level}:{fine_signature}:{_signature(*boundaries, level + 1)}"


def _find_chunk_boundaries(data: bytes, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hash and its prefix sum at each chunk boundary, for chunks of about 2 ** level bytes."""
    windows = sliding_windows(bytes(7) + data, 8)
    zero = np.zeros(1, np.uint64)
    boundary_hashes = [zero]
    prefix_sums = [zero]
    total = zero
    for start in range(0, len(windows), HASH_BATCH_BYTES):
        rolling_hashes = (windows[start : start + HASH_BATCH_BYTES] | 0xFF) * MULTIPLIER
        rolling_hashes ^= rolling_hashes >> 32
        rolling_hashes *= MULTIPLIER
        batch_sums = rolling_hashes.cumsum()
        boundary_indices = (rolling_hashes <= MAX_HASH >> level).nonzero()
        boundary_hashes.append(rolling_hashes[boundary_indices])
        prefix_sums.append(batch_sums[boundary_indices] + total)
        total = total + batch_sums[-1:]
    return np.concatenate([*boundary_hashes, zero]), np.concatenate(
        [*prefix_sums, total]
    )


def _signature(boundary_hashes: np.ndarray, prefix_sums: np.ndarray, level: int) -> str:
    """Encode each chunk as one character, collapsing consecutive duplicates because they add little information."""
    prefix_sums = prefix_sums[boundary_hashes <= MAX_HASH >> level]
    chunk_hashes = prefix_sums[1:] - prefix_sums[:-1]
    chunk_hashes = chunk_hashes[
        np.concatenate([[True], chunk_hashes[1:] != chunk_hashes[:-1]])
        & (chunk_hashes != 0)
    ]
    return ALPHABET[chunk_hashes * MULTIPLIER >> 58].tobytes().decode()
