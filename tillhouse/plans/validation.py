"""Validation job: run data quality checks on a delivery of extracts before loading it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from tillhouse.quality.report import validation_report
from tillhouse.quality.scorecard import monthly_scorecard
from tillhouse.session import map_concurrently, materialize
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.extracts import open_extracts
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ValidationResult:
    """The result of each check, and monthly KPIs computed directly from the extracts."""

    report: DataFrame
    scorecard: DataFrame

    def failed_checks(self) -> list[str]:
        return sorted(
            row.rule
            for row in self.report.filter("NOT passed").select("rule").collect()
        )

    def export(self, warehouse: Warehouse) -> None:
        """Publish both tables as CSV in the ``validation`` layer, serializing ``samples`` as a JSON array."""
        warehouse.export(
            "validation/report", self.report.withColumn("samples", to_json("samples"))
        )
        warehouse.export("validation/monthly_scorecard", self.scorecard)
        warehouse.publish()


def validate_extracts(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    tariffs: Mapping[int, Decimal] | None = None,
) -> ValidationResult:
    """Run all checks without stopping on failures. Raise only if an extract is missing or malformed.

    Deliveries with a channel table do not include shipping tariffs, so supply them by province id through
    ``tariffs`` or the settings. Otherwise, every charged shipping fee fails validation.
    """
    if tariffs:
        settings = replace(
            settings,
            shipping_tariffs=tuple(
                (province, str(fee)) for province, fee in tariffs.items()
            ),
        )
    extracts = open_extracts(spark, folder, settings, verify=True, parse_once=True)
    tables = map_concurrently(
        spark,
        lambda build: materialize(build(extracts)),
        [validation_report, monthly_scorecard],
    )
    return ValidationResult(*tables)
