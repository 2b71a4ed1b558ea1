"""Read and summarize job outputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from macroseries.jobs.ingest import LoadCounts
from macroseries.jobs.merge import MergeCounts
from macroseries.operators.frames import union_all
from macroseries.operators.upsert import MergeRule
from macroseries.plans.marts import MART_SCHEMAS
from macroseries.plans.tables import Tables
from macroseries.warehouse.lookup import to_common_schema
from macroseries.warehouse.store import RAW_TABLES, Warehouse


def read_stored_rows(warehouse: Warehouse, rule: MergeRule) -> DataFrame:
    """Read a raw table with its merge key columns first, omitting ids and feed metadata."""
    value_columns = [name for name in rule.fields if name not in rule.key]
    return (
        warehouse.raw(rule.table)
        .read()
        .selectExpr(*rule.key, *value_columns, "loaded_at")
    )


def read_stored_observations(warehouse: Warehouse) -> DataFrame:
    """Return the union of both raw tables, with the series code or destination as ``item``."""
    return union_all(
        to_common_schema(df, table).selectExpr(
            f"'{table}' AS table_name", "* EXCEPT (id)"
        )
        for table, df in zip(RAW_TABLES, warehouse.read_raw(), strict=True)
    )


def summarize_load(warehouse: Warehouse, counts: LoadCounts) -> DataFrame:
    """Return a load's merge counts and the current row count per table and stored source."""

    def build_count_expr(field: str) -> str:
        entries = ", ".join(
            f"'{table}/{source}', {getattr(merge_counts, field)}L"
            for table, counts_by_source in counts.items()
            for source, merge_counts in counts_by_source.items()
        )
        return (
            f"coalesce(map({entries})[concat(table_name, '/', source)], 0) AS {field}"
        )

    source_dfs = (
        warehouse.raw(table).read().selectExpr(f"'{table}' AS table_name", "source")
        for table in RAW_TABLES
    )
    totals_df = union_all(source_dfs).groupBy("table_name", "source").count()
    return totals_df.selectExpr(
        "table_name",
        "source",
        *map(build_count_expr, MergeCounts._fields),
        "count AS total_rows",
    )


def summarize_marts(tables: Tables) -> DataFrame:
    """Return the row count and year range per mart and area."""
    mart_dfs = (
        tables[mart].selectExpr(f"'{mart}' AS mart", "area_id", "period_year")
        for mart in MART_SCHEMAS
    )
    return (
        union_all(mart_dfs)
        .groupBy("mart", "area_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(period_year) AS first_year"),
            expr("max(period_year) AS last_year"),
        )
    )
