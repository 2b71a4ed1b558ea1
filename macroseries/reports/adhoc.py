"""Ad hoc SELECT queries over the raw, staging and mart tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from macroseries.plans.tables import Tables

UNEMPLOYMENT_IN_RECESSIONS_SQL = """
    WITH employment AS (
        SELECT area_id, period_year, count(*) AS readings, max(value) AS highest
        FROM stg_economic_indicators
        WHERE indicator_type = 'employment'
        GROUP BY area_id, period_year
    )
    SELECT area_id, period_year, gdp_growth_pct, avg_inflation_pct,
           coalesce(readings, 0) AS employment_rows, highest AS max_unemployment_pct
    FROM economic_dashboard LEFT JOIN employment USING (area_id, period_year)
    WHERE gdp_growth_pct < 0 AND period_year BETWEEN :first_year AND :last_year
"""


def run_select(
    tables: Tables, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a Spark SQL query, binding ``parameters`` to its ``:name`` markers.

    The statement is wrapped in parentheses, so anything other than a query is a syntax error.
    """
    tables.create_views()
    query = statement.strip().removesuffix(";")
    return tables.raw_indicators.sparkSession.sql(
        f"(\n{query}\n)", args=dict(parameters or {})
    )
