"""Validate primary key, foreign key, not-null and range constraints, which Parquet doesn't enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, when

from tillhouse.operators.counting import bitmap_bit_mask, bitmap_word_index
from tillhouse.operators.grids import union_all


class ConstraintError(ValueError):
    """Raised when rows violate their table's constraints."""


@dataclass(frozen=True, kw_only=True, eq=False)
class TableSpec:
    """A table's schema and constraints. The first column is the primary key; all keys are integers.

    ``out_of_range`` maps a column to the SQL comparison that matches its invalid values, such as ``<= 0``.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    out_of_range: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the schema's columns from ``df``, cast to their declared types, followed by ``extra_exprs``."""
        cast_exprs = (
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return df.selectExpr(*cast_exprs, *extra_exprs)


def find_violations(
    spec: TableSpec, df: DataFrame, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return rows of ``table_name``, violated ``constraint`` and ``violations`` count; empty for a valid table.

    ``parents`` maps each foreign key to the referenced table, whose key column has the same name.
    """
    violations = union_all(
        [
            *_find_value_violations(spec, df),
            _find_key_violations(spec, df, parents or {}),
        ]
    )
    return violations.selectExpr(
        f"'{spec.name}' AS table_name", "`constraint`", "violations"
    )


def enforce_constraints(violation_dfs: Iterable[DataFrame]) -> None:
    """Raise if any :func:`find_violations` result is non-empty, listing each violated constraint once."""
    if violation_dfs := list(violation_dfs):
        totals = (
            union_all(violation_dfs)
            .groupBy("table_name", "constraint")
            .sum("violations")
            .collect()
        )
        if messages := [
            f"{table}: {constraint} broken {count} times"
            for table, constraint, count in sorted(totals)
        ]:
            raise ConstraintError("; ".join(messages))


def _find_value_violations(spec: TableSpec, df: DataFrame) -> Iterable[DataFrame]:
    """Yield not-null and range violations. Predicate pushdown skips valid row groups using Parquet statistics.

    Spark can't push down a filter that references a ``timestamp_ntz`` column, so those columns are scanned separately.
    """
    checks = [
        (name, f"required {name}", "IS NULL")
        for name in spec.columns
        if name not in spec.optional
    ]
    checks += [
        (name, f"range of {name}", comparison)
        for name, comparison in spec.out_of_range.items()
    ]
    for is_timestamp in (False, True):
        predicates = {
            constraint: f"`{name}` {comparison}"
            for name, constraint, comparison in checks
            if (spec.columns[name] == "timestamp_ntz") == is_timestamp
        }
        if predicates:
            labels_sql = ", ".join(
                f"IF({predicate}, '{constraint}', NULL)"
                for constraint, predicate in predicates.items()
            )
            invalid_df = df.filter(" OR ".join(predicates.values()))
            yield invalid_df.selectExpr(
                f"explode(array_compact(array({labels_sql}))) AS `constraint`",
                "1L AS violations",
            )


def _find_key_violations(
    spec: TableSpec, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Find duplicate primary keys and orphaned foreign key values in a single aggregation, without a join."""
    keys = [spec.key, *parents]
    key_values = df.selectExpr(
        f"posexplode(array({', '.join(f'bigint(`{key}`)' for key in keys)})) AS (key, value)"
    )
    parent_key_values = (
        parent.selectExpr(
            f"{keys.index(key)} AS key", f"`{key}` AS value", "true AS offered"
        )
        for key, parent in parents.items()
    )
    mask = bitmap_bit_mask("value")
    is_parent = col("offered")
    bitmap_words = (
        union_all([key_values.withColumn("offered", lit(False)), *parent_key_values])
        .filter("value IS NOT NULL")
        .groupBy("key", bitmap_word_index("value"))
        .agg(
            F.count("*").alias("uses"),
            bit_or(when(is_parent, 0).otherwise(mask)).alias("used"),
            bit_or(when(is_parent, mask).otherwise(0)).alias("known"),
        )
    )
    labels_sql = ", ".join(
        [f"'primary key {spec.key}'", *(f"'foreign key {key}'" for key in parents)]
    )
    return bitmap_words.selectExpr(
        f"array({labels_sql})[key] AS `constraint`",
        "IF(key = 0, uses - bit_count(used), bit_count(used & ~known)) AS violations",
    ).filter("violations > 0")
