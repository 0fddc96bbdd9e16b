"""Exact deduplication in two passes, with built-in functions only.

The first pass builds a Bloom filter of the hashes that may be repeated. In the second, only the rows that hit it
are shuffled and compared by SHA-256; all others are known to be unique and pass straight through.

Texts are equal if they are identical without their ASCII white space, and null counts as empty. Of equal texts the
row with the most code points stays, then the one with the smallest ``doc_id``; a null id comes last. Of a row that
is repeated outright, one copy stays. No documents give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillhouse.llm.bloom import FILTER_WORDS, BloomFilter
from tillhouse.llm.groups import join_groups, summarize_groups
from tillhouse.llm.texts import text_or_empty
from tillhouse.session import materialize

WHITE_SPACE = " \t\n\v\f\r"


def find_exact_duplicates(
    documents: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """For every row: ``doc_id``, the ``keep_id`` that stays for it, ``group_size``, ``kept`` and ``text_sha256``."""
    # The serial number tells repeated rows apart. It is stored, so a retried task can't draw another.
    hashed = materialize(
        documents.select(
            "doc_id", *_dedup_columns(), monotonically_increasing_id().alias("serial")
        )
    )
    unique, suspects = _split_duplicate_candidates(hashed, filter_words)

    best = F.min(struct("precedence", "serial")).alias("best")
    groups = summarize_groups(
        suspects, "digest", "serial", best, count("*").alias("group_size")
    )
    compared = join_groups(suspects, groups, "digest", "serial").selectExpr(
        "doc_id",
        "best.precedence.doc_id AS keep_id",
        "group_size",
        "serial = best.serial AS kept",
        "digest",
    )
    passed = unique.selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
    )
    return (
        passed.unionByName(compared)
        .withColumn("text_sha256", lower(F.hex("digest")))
        .drop("digest")
    )


def drop_exact_duplicates(
    documents: DataFrame, filter_words: int = FILTER_WORDS
) -> DataFrame:
    """The documents that stay, with all their columns. A task shuffles at most one row of each group of copies.

    The second pass knows the suspects by a cheap hash of their raw text, so only they are digested again.
    """
    content, (digest, precedence) = xxhash64("text").alias("content"), _dedup_columns()
    _, suspected = _split_duplicate_candidates(
        materialize(documents.select(content, digest)), filter_words
    )
    rows = documents.select(struct("*").alias("row"), "doc_id", "text", content)
    unique, suspects = BloomFilter.of(suspected, col("content"), filter_words).split(
        rows, col("content")
    )
    winners = suspects.groupBy(digest).agg(min_by("row", precedence).alias("row"))
    return unique.select("row").union(winners.select("row")).select("row.*")


def _dedup_columns() -> tuple[Column, Column]:
    """A row's ``digest``, and its ``precedence`` among the rows that share it: the least stays."""
    squeezed = text_or_empty()
    for character in WHITE_SPACE:
        squeezed = replace(squeezed, lit(character))
    precedence = struct(-length(text_or_empty()), isnull("doc_id"), "doc_id")
    return unhex(sha2(squeezed, 256)).alias("digest"), precedence.alias("precedence")


def _split_duplicate_candidates(
    hashed: DataFrame, filter_words: int
) -> tuple[DataFrame, DataFrame]:
    return BloomFilter.of_repeated(hashed, col("digest"), filter_words).split(
        hashed, col("digest")
    )
