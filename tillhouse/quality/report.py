"""Validation report with a pass/fail result per data quality rule for one batch of extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list

from tillhouse.operators.grids import literal_table, union_all
from tillhouse.quality import accounting, fulfilment, integrity, timing
from tillhouse.quality.checks import Rule, split_independent_rules, run_rules
from tillhouse.session import map_concurrently, materialize
from tillhouse.settings import Settings
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.relations import get_first_per_order
from tillhouse.sources.schemas import TEXT

RULE_SETS = (
    integrity.DUPLICATE_KEY_RULES,
    integrity.FOREIGN_KEY_RULES,
    integrity.VALUE_DOMAIN_RULES,
    integrity.SHARED_ADDRESS_RULES,
    accounting.AMOUNT_RULES,
    accounting.STORE_AND_SHIPPING_RULES,
    accounting.PAYMENT_RULES,
    fulfilment.STATUS_COMBINATION_RULES,
    fulfilment.SHIPMENT_RULES,
    timing.TIME_BOUND_RULES,
    timing.CUSTOMER_TIMELINE_RULES,
    timing.ORDER_SESSION_RULES,
    timing.SURVEY_TIMING_RULES,
)
MAX_SAMPLES = 5


def all_rules(settings: Settings, *, normalized: bool = False) -> list[Rule]:
    rules = [rule for rule_set in RULE_SETS for rule in rule_set.rules(settings)]
    if not normalized:
        return rules
    replaced_names = {
        f"domain:{table}.channel" for table in integrity.TABLES_WITH_CHANNEL
    }
    return [
        *(rule for rule in rules if rule.name not in replaced_names),
        *integrity.channel_table_rules(),
    ]


def validation_report(
    extracts: Extracts, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Return the ``violations`` count, ``passed`` flag and ``samples`` for each rule, including passing rules.

    The samples are the first distinct offending values, sorted as strings. Each task keeps only its local top N,
    so a rule that most rows violate doesn't shuffle all its violations to a single partition.
    """
    rules = (
        all_rules(extracts.settings, normalized=extracts.normalized)
        if rules is None
        else rules
    )
    # These inputs are shared by several rule groups, and each group runs as a separate job.
    first_per_order = {
        f"first_{table}": get_first_per_order(extracts, table)
        for table in ("payment", "shipment")
    }
    extracts = extracts.keeping(
        {"sales_order": extracts["sales_order"].distinct(), **first_per_order}
    )

    def materialize_violations(rule_group: Sequence[Rule]) -> DataFrame:
        return materialize(run_rules(extracts, rule_group, {"offender": TEXT}))

    violations = union_all(
        map_concurrently(
            extracts.spark, materialize_violations, split_independent_rules(rules)
        )
    )
    offenders = violations.filter("offender IS NOT NULL").distinct()
    row_number = F.row_number().over(Window.partitionBy("rule").orderBy("offender"))
    samples = offenders.withColumn("place", row_number).filter(
        col("place") <= MAX_SAMPLES
    )
    zero_counts = literal_table(
        extracts.spark,
        ([rule.name, 0] for rule in rules),
        "rule string, violations bigint",
    )
    combined = union_all(
        [zero_counts, violations.selectExpr("rule", "1L AS violations"), samples]
    )
    report = combined.groupBy("rule").agg(
        F.sum("violations").alias("violations"),
        array_sort(collect_list("offender")).alias("samples"),
    )
    return report.selectExpr(
        "rule", "violations", "violations = 0 AS passed", "samples"
    )
