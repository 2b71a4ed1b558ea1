"""The five KPI cards shown for each area."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from macroseries.functions.labels import (
    billions_label,
    direction,
    dollars_label,
    percent_label,
)
from macroseries.reports.views import REPORT_YEARS, YearRange, get_latest_snapshots


class KpiCard(NamedTuple):
    """A dashboard metric, its label formatter and an optional growth rate column shown under it."""

    metric: str
    label: Callable[[str], Column]
    growth: str | None = None

    def render(self) -> Column:
        """Return a struct of the card's display fields for one dashboard row."""
        null_string = expr("string(NULL)")
        return struct(
            lit(self.metric),
            "period_year",
            self.label(self.metric),
            percent_label(self.growth) if self.growth else null_string,
            direction(self.growth) if self.growth else null_string,
        )


KPI_CARDS = (
    KpiCard("gdp_usd_bn", billions_label, growth="gdp_growth_pct"),
    KpiCard("gdp_per_capita_usd", dollars_label),
    KpiCard("avg_inflation_pct", percent_label),
    KpiCard("remittance_usd_bn", billions_label, growth="remittance_yoy_pct"),
    KpiCard("remittance_pct_gdp", percent_label),
)


def build_kpi_cards(dashboard: DataFrame, years: YearRange = REPORT_YEARS) -> DataFrame:
    """Return one row per area and KPI card, using the area's latest year within the range."""
    cards = inline(array(*(card.render() for card in KPI_CARDS)))
    return get_latest_snapshots(dashboard, 1, years).select(
        "area_id",
        cards.alias("metric", "period_year", "value_label", "delta_label", "direction"),
    )
