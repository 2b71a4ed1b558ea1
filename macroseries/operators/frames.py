"""Helpers for conforming DataFrames to a schema and unioning them."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from macroseries.schemas import Schema


def conform_to_schema(
    df: DataFrame, schema: Schema, keep: Iterable[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns in order, then ``keep``. Fails on a missing column."""
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()), *keep
    )


def add_missing_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add any schema columns missing from ``df`` as typed nulls."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: dtype for name, dtype in schema.items() if name not in existing_cols
    }
    return df.selectExpr("*", *_null_column_exprs(missing_cols)) if missing_cols else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(f"SELECT {', '.join(_null_column_exprs(schema))} WHERE false")


def _null_column_exprs(schema: Schema) -> list[str]:
    return [f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()]
