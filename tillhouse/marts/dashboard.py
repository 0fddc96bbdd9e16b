"""Sales dashboard queries. They read only stored marts, never fact tables or extracts."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, when

from tillhouse.codes import CHANNELS
from tillhouse.functions.measures import NPS_COUNT_COLUMNS, zero_if_null
from tillhouse.marts.filters import filter_channels, filter_provinces
from tillhouse.marts.nps import nps_cube
from tillhouse.marts.products import PRODUCT_COLUMNS, product_rank_cube
from tillhouse.marts.sales import FILTER_COLUMNS, sales_cube
from tillhouse.marts.store import FILTER_MARTS, Mart, has_mart, read_mart
from tillhouse.marts.users import active_users_cube
from tillhouse.operators.grids import explode_combinations, union_all
from tillhouse.sources.warehouse import Warehouse

SALES_CARDS = ("orders", "revenue", "avg_ticket", "net_revenue", "tax", "shipping")
USER_CARDS = ("active_users", "sessions")
NPS_CARDS = (*NPS_COUNT_COLUMNS, "nps")


class Dashboard:
    """Dashboard panel queries, each covering every combination of the month, channel and province filters."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.total = warehouse.settings.total_label
        self.months = warehouse.settings.months

    @cached_property
    def channels(self) -> list[str]:
        """The channel filter options, with those in ``CHANNELS`` first."""
        if not has_mart(self.warehouse, filter_channels):
            return list(CHANNELS)
        names = {
            row.channel for row in read_mart(self.warehouse, filter_channels).collect()
        } - {self.total}
        return [name for name in CHANNELS if name in names] + sorted(
            names - set(CHANNELS)
        )

    def cell(self, cube: Mart, **selection: str) -> DataFrame:
        """Filter a cube to one selection, such as ``month="2025-03"``. Omitted filters default to the total."""
        df = read_mart(self.warehouse, cube)
        filters = {
            column: self.total
            for column in (*FILTER_COLUMNS, "source")
            if column in df.columns
        } | selection
        for column, value in filters.items():
            df = df.filter(col(column) == value)
        return df

    def filter_values(self) -> DataFrame:
        """Return the options for each filter."""
        marts = (read_mart(self.warehouse, mart) for mart in FILTER_MARTS)
        return union_all(
            mart.unpivot([], mart.columns, "filter_name", "choice") for mart in marts
        )

    def kpi_cards(self) -> DataFrame:
        """Return the KPIs, null where data is missing. Sessions ignore channel and province; NPS ignores province."""
        users = self._totals_over(active_users_cube, "source")
        cards = self._sales().join(users, "month", "left")
        cards = cards.join(
            read_mart(self.warehouse, nps_cube), ["month", "channel"], "left"
        )
        return cards.select(*FILTER_COLUMNS, *SALES_CARDS, *USER_CARDS, *NPS_CARDS)

    def monthly_trends(self) -> DataFrame:
        """Return monthly series of revenue, average ticket, active users and NPS, null where data is missing."""
        monthly_kpis = self.kpi_cards().filter(col("month") != self.total)
        return monthly_kpis.select(
            "channel",
            "province",
            "month",
            "revenue",
            "avg_ticket",
            "active_users",
            "nps",
        )

    def channel_pivot(self) -> DataFrame:
        """Return revenue per month and province filter value, pivoted by channel."""
        monthly_sales = self._sales().filter(col("month") != self.total)
        revenue_columns = (
            zero_if_null(F.max(when(col("channel") == name, col("revenue")))).alias(
                f"{name.lower()}_revenue"
            )
            for name in self.channels
        )
        return monthly_sales.groupBy("month", "province").agg(*revenue_columns)

    def breakdowns(self) -> DataFrame:
        """Return revenue by channel and by province, and users by source. Each breakdown ignores its own filter."""
        sales = self._sales()
        users = read_mart(self.warehouse, active_users_cube)
        sources = explode_combinations(
            users.select("source").distinct(), {"month": [*self.months, self.total]}
        )
        by_dimension = {
            "channel": sales.select("month", "province", "channel", "revenue"),
            "province": sales.select("month", "channel", "province", "revenue"),
            "source": sources.join(users, ["month", "source"], "left").select(
                "month", lit(self.total), "source", col("active_users").cast("double")
            ),
        }
        combined = union_all(
            df.toDF("month", "other_filter", "member", "value").select(
                lit(dimension).alias("breakdown"), "*"
            )
            for dimension, df in by_dimension.items()
        )
        return combined.filter(col("member") != self.total).withColumn(
            "value", zero_if_null("value")
        )

    def tax_table(self) -> DataFrame:
        """Return net revenue, tax and shipping for provinces with sales per month and channel, with the total last."""
        sales = read_mart(self.warehouse, sales_cube).withColumn(
            "is_total", col("province") == self.total
        )
        position = row_number().over(
            Window.partitionBy("month", "channel").orderBy("is_total", "province")
        )
        numbered = sales.withColumn("position", position).withColumn(
            "province", expr("IF(is_total, 'Total', province)")
        )
        measures = ("orders", "net_revenue", "tax", "shipping", "revenue")
        return numbered.select(
            "month", "channel", "position", "province", "is_total", *measures
        )

    def top_products(self, top_n: int = 10) -> DataFrame:
        """Return the top products by revenue for each filter combination, including ties at the cutoff."""
        return read_mart(self.warehouse, product_rank_cube).filter(col("rank") <= top_n)

    def product_trends(self) -> DataFrame:
        """Return each product's revenue and rank per month and channel filter value, null where it had no sales."""
        product_sales = self._totals_over(product_rank_cube, "province")
        series = product_sales.groupBy(*PRODUCT_COLUMNS).agg(
            expr(
                "map_from_entries(collect_list(struct(channel || month, struct(item_revenue, rank)))) AS points"
            )
        )
        grid = explode_combinations(
            series, {"channel": [*self.channels, self.total], "month": self.months}
        )
        trends = grid.withColumn(
            "point", expr("try_element_at(points, channel || month)")
        )
        return trends.select(
            *PRODUCT_COLUMNS, "channel", "month", "point.item_revenue", "point.rank"
        )

    def _totals_over(self, cube: Mart, column: str) -> DataFrame:
        return (
            read_mart(self.warehouse, cube)
            .filter(col(column) == self.total)
            .drop(column)
        )

    def _sales(self) -> DataFrame:
        """Return the sales cube with a row for every filter combination, null where there are no sales."""
        provinces = read_mart(self.warehouse, filter_provinces).distinct()
        grid = explode_combinations(
            provinces,
            {
                "month": [*self.months, self.total],
                "channel": [*self.channels, self.total],
            },
        )
        return grid.join(
            read_mart(self.warehouse, sales_cube), list(FILTER_COLUMNS), "left"
        )
