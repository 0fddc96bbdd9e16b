"""Harmonic bin packing (Lee and Lee, 1985) of tokenized documents into training sequences.

A piece longer than 1/(k+1) of a sequence and at most 1/k of it belongs to size class k, and a sequence of that class
holds exactly k pieces. A piece's class is independent of other pieces, so each task packs its own partition with one
open sequence per class, and tokens are never shuffled.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.texts import blocks, limit_batches, text_or_empty
from tillhouse.llm.tokens import text_encoder

ID_BYTES = 4
PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
PIECES_PER_BATCH = 2048


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int

    def part(self, offset: int, length: int) -> Piece:
        ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return Piece(self.doc_id, self.start + offset, length, ids, self.doc_tokens)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of the vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    capacity: int = 4096,
    max_padding: float = 0.05,
) -> DataFrame:
    """Tokenize full texts, append ``eos_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document, its ``ids`` as
    little-endian uint32 values, ``doc_tokens``, and its assigned ``sequence_id`` and ``offset``. Sequence ids
    are unique but not consecutive.

    A document is split if it exceeds ``capacity``, or if its size class would leave more than ``max_padding`` of a
    sequence empty; ``max_padding=1`` disables the latter. Pieces in sequences still open at the end of a partition
    are packed sequentially, so at most one sequence per partition exceeds the padding limit. Null or empty texts
    encode to just ``eos_id``. Duplicate rows and rows with null ids are all packed, and empty input returns no rows.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError(
            "The capacity must be positive, and the padding a share from 0 to 1"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    schema = to_arrow_schema(StructType.fromDDL(PIECES_SCHEMA))
    min_fill = capacity * (1 - max_padding)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized_docs = _tokenize_batches(batches, tokenizer_json, eos_id)
        pieces = (
            piece
            for document in tokenized_docs
            for piece in _split_document(document, capacity, min_fill)
        )
        rows = _assign_positions(_pack_sequences(pieces, capacity, min_fill))
        while batch_rows := list(islice(rows, PIECES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)

    limit_batches(documents.sparkSession)
    # Sort within partitions so that a retried task produces the same sequences.
    texts_df = documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    packed_df = texts_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, PIECES_SCHEMA
    )
    return packed_df.withColumn(
        "sequence_id", expr("shiftleft(bigint(spark_partition_id()), 32) + sequence_id")
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` padded to ``capacity`` and its piece ``lengths`` in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    grouped_df = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return grouped_df.select(
        "sequence_id", padded_ids.alias("ids"), col("parts.length").alias("lengths")
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, eos_id: int
) -> Iterator[Piece]:
    encode = text_encoder(tokenizer_json)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        encoded = (ids for block in blocks(batch["text"]) for ids in encode(block))
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            length = len(ids) + 1
            yield Piece(
                doc_id,
                0,
                length,
                ids.values.to_numpy().astype("<u4", copy=False).tobytes() + eos_bytes,
                length,
            )
        pa.default_memory_pool().release_unused()


def _split_document(document: Piece, capacity: int, min_fill: float) -> Iterator[Piece]:
    """Split a document into pieces, shrinking each to the next size class until its sequence would reach ``min_fill``."""
    offset = 0
    while offset < document.length:
        length = min(document.length - offset, capacity)
        while capacity // length * length < min_fill:
            length = capacity // (capacity // length + 1)
        yield document.part(offset, length)
        offset += length


def _pack_sequences(
    pieces: Iterable[Piece], capacity: int, min_fill: float
) -> Iterator[list[Piece]]:
    open_bins = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)
    yield from _pack_sequentially(
        [piece for size_class in sorted(open_bins) for piece in open_bins[size_class]],
        capacity,
        min_fill,
    )


def _pack_sequentially(
    pieces: Iterable[Piece], capacity: int, min_fill: float
) -> Iterator[list[Piece]]:
    sequence, remaining = [], capacity
    for piece in pieces:
        if piece.length > remaining:
            if capacity - remaining < min_fill:
                sequence.append(piece.part(0, remaining))
                piece = piece.part(remaining, piece.length - remaining)
            yield sequence
            sequence, remaining = [], capacity
        sequence.append(piece)
        remaining -= piece.length
    if sequence:
        yield sequence


def _assign_positions(sequences: Iterable[list[Piece]]) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences):
        offset = 0
        for piece in sequence:
            yield *piece, sequence_id, offset
            offset += piece.length
