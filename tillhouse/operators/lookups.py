"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Mapping[str, str],
    how: str = "left",
    *,
    found: str | None = None,
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join the non-key columns of ``lookup_df``, which must have one row per key, onto ``df``.

    ``on`` is the join key's name, or maps the key columns of ``df`` to those of ``lookup_df``. ``found`` names a
    new boolean column that indicates whether a row matched.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise both sides are shuffled, and adaptive query
    execution splits the partition of a hot key, such as a store's address or the kiosk account, across many
    tasks. If a numeric key is often null, ``spread_nulls_by`` names a column used to salt those rows.
    """
    join_keys = {on: on} if isinstance(on, str) else on
    key_aliases = {name: f"_lookup_{name}" for name in join_keys.values()}
    conditions = []
    for left_key, right_key in join_keys.items():
        left_expr = (
            f"coalesce({_force_shuffle_expr(left_key)}, xxhash64(`{spread_nulls_by}`))"
            if spread_nulls_by
            else _force_shuffle_expr(left_key)
        )
        # For joins that drop unmatched rows, the null check is pushed down to the scan, so null keys aren't shuffled.
        conditions.append(
            f"`{left_key}` IS NOT NULL AND {left_expr} = {_force_shuffle_expr(key_aliases[right_key])}"
        )
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    if found:
        joined = joined.withColumn(found, isnotnull(next(iter(key_aliases.values()))))
    return joined.drop(*key_aliases.values())


def _force_shuffle_expr(key: str) -> str:
    """Wrap the key in a no-op expression so the join doesn't share its partitioning with adjacent operators.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on
    its partitioning. A side that was just grouped by the key would reuse that shuffle and prevent the split.
    """
    return f"greatest(`{key}`, `{key}`)"
