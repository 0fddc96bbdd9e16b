"""Upsert dimensions incrementally (SCD Type 1), keeping the surrogate keys that facts reference stable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, struct

from tillhouse.operators.constraints import enforce_constraints, find_violations
from tillhouse.operators.grids import union_all
from tillhouse.session import materialize_and_observe
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.dimensions import (
    MEMBER_BUILDERS,
    build_dimension,
    assign_surrogate_keys,
)
from tillhouse.star.model import Dimension


@dataclass(frozen=True)
class MemberChanges:
    """Dimension members inserted (``added``) or updated (``changed``) by a merge. Each is None if there are none."""

    added: DataFrame | None = None
    changed: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.added is not None or self.changed is not None


def upsert_dimension(
    dimension: Dimension, extracts: Extracts, warehouse: Warehouse, load_number: int
) -> DataFrame:
    """Create or merge a dimension, then publish and return it. New members are tagged with ``load_number``."""
    name = f"star/{dimension.name}"
    if name not in warehouse:
        members = build_dimension(dimension, extracts).withColumn(
            "load_number", lit(load_number)
        )
        initial_load = warehouse.write(name, members)
        enforce_constraints([find_violations(dimension, initial_load)])
        warehouse.publish()
    elif merge_dimension(dimension, extracts, warehouse, load_number=load_number):
        warehouse.publish()
    return warehouse.read(name)


def merge_dimension(
    dimension: Dimension,
    extracts: Extracts,
    warehouse: Warehouse,
    **audit_columns: object,
) -> MemberChanges:
    """Merge incoming members into a stored dimension and enforce its constraints. The caller must publish.

    Existing members keep their keys and have their attributes overwritten. New members get the next surrogate keys
    in natural key order, plus ``audit_columns``. Existing files are only rewritten if an attribute changed.
    """
    name = f"star/{dimension.name}"
    natural_key = list(dimension.natural_key.values())
    stored, members = warehouse.read(name), MEMBER_BUILDERS[dimension](extracts)
    attributes = [column for column in dimension.columns if column in members.columns]
    members = members.select(
        *(col(column).cast(dimension.columns[column]) for column in attributes)
    )

    matched = stored.join(members, natural_key, "left_semi").select(
        *natural_key, struct("*").alias("stored")
    )
    is_unchanged = " AND ".join(
        f"`{column}` <=> stored.`{column}`" for column in attributes
    )
    upserts, (has_inserts, has_updates) = materialize_and_observe(
        members.join(matched, natural_key, "left").filter(f"NOT ({is_unchanged})"),
        expr("struct(any(stored IS NULL), any(stored IS NOT NULL))"),
    )
    added = changed = None
    if has_updates:
        projection = (
            column if column in attributes else f"stored.{column}"
            for column in stored.columns
        )
        changed = upserts.filter("stored IS NOT NULL").select(*projection)
        warehouse.write(
            name, union_all([stored.join(changed, dimension.key, "left_anti"), changed])
        )
    if has_inserts:
        max_key = stored.agg(greatest(F.max(dimension.key), lit(0))).first()[0]
        new_members = assign_surrogate_keys(
            dimension, upserts.filter("stored IS NULL"), max_key + 1
        )
        inserts = new_members.select(
            "*", *(lit(value).alias(column) for column, value in audit_columns.items())
        )
        added = warehouse.append(name, union_all([stored.limit(0), inserts]))
    if changes := MemberChanges(added, changed):
        enforce_constraints([find_violations(dimension, warehouse.read(name))])
    return changes
