"""Data quality rule types, and a runner that batches rules to share scans and joins."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, posexplode, when

from tillhouse.functions.text import sql_list, sql_text
from tillhouse.operators.grids import union_all
from tillhouse.quality.context import PRIMARY_KEY_JOINS, ContextJoin
from tillhouse.settings import Settings
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.schemas import get_primary_key


@dataclass(frozen=True)
class RowRule:
    """A row-level rule that flags rows of ``table`` where ``broken`` is true after applying the joins in ``needs``.

    ``broken`` is a Column or SQL predicate. ``shows`` maps output columns to SQL expressions. By default, ``row_id``
    and ``offender`` hold the primary key, and other output columns come from the row's column of the same name.
    """

    name: str
    table: str
    broken: Column | str
    needs: Sequence[ContextJoin] = ()
    shows: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TableRule:
    """A rule that spans multiple rows. ``find`` returns distinct violations with an ``offender`` column.

    Rules can share a ``find`` function whose output includes a ``rule`` column. It then runs once for all of them.
    """

    name: str
    find: Callable[[Extracts], DataFrame]


Rule = RowRule | TableRule


@dataclass(frozen=True, eq=False)
class RuleSet:
    """A group of related rules and the schema of their violations, excluding the leading ``rule`` column."""

    columns: Mapping[str, str]
    rules: Callable[[Settings], list[Rule]]

    def findings(self, extracts: Extracts) -> DataFrame:
        return run_rules(extracts, self.rules(extracts.settings), self.columns)


def run_rules(
    extracts: Extracts, rules: Iterable[Rule], schema: Mapping[str, str]
) -> DataFrame:
    """Evaluate the rules and return one row per violation, with ``rule`` and the columns in ``schema``.

    For each table, row rules without joins share one scan and those with joins share another. Each join runs once.
    """
    names_by_finder: dict[Callable, list[str]] = defaultdict(list)
    scans: dict[tuple[str, bool], list[RowRule]] = defaultdict(list)
    for rule in rules:
        if isinstance(rule, TableRule):
            names_by_finder[rule.find].append(rule.name)
        else:
            scans[rule.table, bool(rule.needs)].append(rule)
    violation_dfs = [
        _with_rule_name(finder(extracts), names, schema)
        for finder, names in names_by_finder.items()
    ]
    if scans:
        # Duplicate rows violate the same rules, so deduplicate after filtering to shuffle only the few flagged rows.
        flagged = union_all(
            _evaluate_row_rules(extracts, table, group, schema)
            for (table, _), group in scans.items()
        )
        violation_dfs.append(flagged.distinct().select("rule", *schema))
    return union_all(violation_dfs)


def split_independent_rules(rules: Iterable[Rule]) -> list[list[Rule]]:
    """Split rules into groups that can run as separate jobs without repeating shared work.

    Adaptive query execution replans the whole query after each stage, which is slow for a query with seventy rules.
    """
    groups: dict[str, list[Rule]] = defaultdict(list)
    for rule in rules:
        groups[
            rule.table if isinstance(rule, RowRule) else rule.name.partition(":")[0]
        ].append(rule)
    return sorted(groups.values(), key=len, reverse=True)


def _with_rule_name(
    violations_df: DataFrame, rule_names: Sequence[str], schema: Mapping[str, str]
) -> DataFrame:
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()
    ]
    if "rule" in violations_df.columns:
        return violations_df.filter(f"rule IN ({sql_list(rule_names)})").selectExpr(
            "rule", *cast_exprs
        )
    return violations_df.selectExpr(f"{sql_text(rule_names[0])} AS rule", *cast_exprs)


def _evaluate_row_rules(
    extracts: Extracts, table: str, rules: Sequence[RowRule], schema: Mapping[str, str]
) -> DataFrame:
    key = get_primary_key(table)
    predicates = [
        expr(rule.broken) if isinstance(rule.broken, str) else rule.broken
        for rule in rules
    ]
    structs = [
        when(predicate, _violation_struct(rule, key, schema))
        for predicate, rule in zip(predicates, rules)
    ]
    flagged = _join_rule_dependencies(extracts, table, rules).filter(
        reduce(operator.or_, predicates)
    )
    exploded = flagged.select(
        col(key).alias("_row"), posexplode(array(*structs)).alias("_test", "_finding")
    )
    return exploded.filter("_finding IS NOT NULL").selectExpr(
        f"'{table}' AS _table", "_row", "_test", "_finding.*"
    )


def _join_rule_dependencies(
    extracts: Extracts, table: str, rules: Sequence[RowRule]
) -> DataFrame:
    joins = dict.fromkeys(join for rule in rules for join in rule.needs)
    df = (
        extracts.unique(table)
        if any(join in PRIMARY_KEY_JOINS for join in joins)
        else extracts[table]
    )
    for join in sorted(joins, key=lambda join: join not in PRIMARY_KEY_JOINS):
        df = join(df, extracts)
    return df


def _violation_struct(rule: RowRule, key: str, schema: Mapping[str, str]) -> Column:
    column_exprs = {"row_id": key, "offender": key, **rule.shows}
    fields = ", ".join(
        f"CAST({column_exprs.get(name, name)} AS {dtype}) AS {name}"
        for name, dtype in schema.items()
    )
    return expr(f"struct({sql_text(rule.name)} AS rule, {fields})")
