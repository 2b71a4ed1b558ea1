"""Test helpers for building small tables and comparing results."""

import itertools
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from macroseries import crosscheck
from macroseries.schemas import INPUT_TABLE_SCHEMAS, Schema
from macroseries.session import build_session
from macroseries.vocabulary import Series

STORED_AT = datetime(2026, 1, 15, 9, tzinfo=UTC)
LANDED_AT = datetime(2026, 3, 10, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
_id_counter = itertools.count(1)


def create_local_session() -> SparkSession:
    """Create a small local session, far from UTC to expose results that depend on the time zone."""
    # Query planning dominates test runtime, so the JVM's optimizing compiler never pays off.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": jvm_options,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def make_arrow_table(schema: Schema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Missing fields are null; decimals and dates may be given as strings."""
    rows, columns = list(rows), {}
    for name, dtype in schema.items():
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            arrow_type = pa.decimal128(
                *map(int, dtype[len("decimal(") : -1].split(","))
            )
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        else:
            arrow_type = _ARROW_TYPES[dtype]
        if dtype == "date":
            values = [
                date.fromisoformat(v) if isinstance(v, str) else v for v in values
            ]
        columns[name] = pa.array(values, arrow_type)
    return pa.table(columns)


def make_df(spark: SparkSession, schema: Schema, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from rows with the given schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_input_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet part file to an input table stored as a directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(INPUT_TABLE_SCHEMAS[table_name], rows),
        table_dir / f"part-{next(_id_counter)}.parquet",
    )


def make_indicator_row(
    series: Series, period_date: str | date, value: object, **overrides: object
) -> dict:
    """Build a raw indicator row."""
    return {
        "id": next(_id_counter),
        "area_id": 1,
        "source": series.source,
        "series_code": series.code,
        "series_name": "A series",
        "period_date": period_date,
        "frequency": "ANNUAL" if series.source == "WORLD_BANK" else "MONTHLY",
        "value": value,
        "unit": "units",
        "country_code": "PH ",
        "loaded_at": STORED_AT,
        **overrides,
    }


def make_remittance_row(
    period_date: str | date, usd: object, **overrides: object
) -> dict:
    """Build a raw remittance row, by default an annual total."""
    return {
        "id": next(_id_counter),
        "area_id": 1,
        "source": "WORLD_BANK",
        "period_date": period_date,
        "frequency": "ANNUAL",
        "remittance_usd": usd,
        "country_destination": "ALL",
        "loaded_at": STORED_AT,
        **overrides,
    }


def figures(
    series: Series, values: Mapping[str, object], **overrides: object
) -> list[dict]:
    """Build raw indicator rows from values keyed by year (``2023``) or month (``2023-04``)."""
    return [
        make_indicator_row(series, f"{period}-01-01"[:10], value, **overrides)
        for period, value in values.items()
    ]


def make_monthly_total_rows(
    amounts: Mapping[str, object], **overrides: object
) -> list[dict]:
    """Build raw central bank (BSP) remittance totals from amounts keyed by month."""
    return [
        make_remittance_row(
            f"{month}-01", usd, source="BSP", frequency="MONTHLY", **overrides
        )
        for month, usd in amounts.items()
    ]


def make_incoming_record(
    seq: int, series: Series, period: str, value: str | None, **overrides: object
) -> dict:
    """Build an incoming indicator record with a sequence number and landing timestamp."""
    return {
        **make_indicator_row(series, period, value),
        "seq": seq,
        "landed_at": LANDED_AT,
        **overrides,
    }


def make_landed_file_row(
    file_id: int, body: str | None, code: str = "", **overrides: object
) -> dict:
    """Build a row compatible with all three landed-file table schemas."""
    return {
        "file_id": file_id,
        "area_id": 1,
        "country_code": "PH",
        "series_code": code,
        "fetch_id": 1,
        "page_no": 1,
        "doc_kind": "data",
        "landed_at": LANDED_AT,
        "body": body,
        **overrides,
    }


def make_catalog_row(series: Series, measure: str = "value") -> dict:
    """Build a series catalog row."""
    return {
        "series_code": series.code,
        "source": series.source,
        "series_name": f"Name of {series.code}",
        "unit": "units",
        "frequency": "ANNUAL" if series.source == "WORLD_BANK" else "MONTHLY",
        "measure": measure,
    }


def make_page_body(
    observations: Sequence[tuple[object, object]], **pagination: object
) -> str:
    """Build the JSON body of an API response page from (date, value) pairs."""
    data = [{"date": period, "value": value} for period, value in observations]
    return json.dumps([{"page": 1, "pages": 1, "total": len(data), **pagination}, data])


def make_cube_body(
    dimensions: Mapping[str, Sequence[str]],
    values: Sequence[object] | None,
    wrap: bool = True,
) -> str:
    """Build a JSON-stat cube from labels per dimension. Codes start at 8 to expose string sorting."""
    dimension_metadata: dict[str, object] = {"id": list(dimensions)}
    for name, labels in dimensions.items():
        codes = {str(8 + position): position for position in range(len(labels))}
        dimension_metadata[name] = {
            "category": {"index": codes, "label": dict(zip(codes, labels))}
        }
    cube = (
        {"dimension": dimension_metadata}
        if values is None
        else {"dimension": dimension_metadata, "value": values}
    )
    return json.dumps({"dataset": cube} if wrap else cube)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    table = _to_arrow(result)
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=lambda row: [(cell is None, cell) for cell in row])


def collect_rows_as_text(df: DataFrame, *columns: str) -> list[tuple]:
    """Like :func:`collect_sorted_rows`, but format decimals (normalized) and dates (ISO) as strings."""

    def format_cell(cell: object) -> object:
        if isinstance(cell, Decimal):
            return f"{cell.normalize():f}"
        return cell.isoformat() if isinstance(cell, date) else cell

    return [tuple(map(format_cell, row)) for row in collect_sorted_rows(df, *columns)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_scan_metrics(df: DataFrame) -> dict[str, int]:
    """Execute a single-scan, shuffle-free plan and return the number of files and rows read."""
    df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    metric_names = {"files": "numFiles", "rows": "numOutputRows"}
    return {
        name: metrics.apply(metric).value() for name, metric in metric_names.items()
    }


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against a directory of input tables."""
    with duckdb.connect() as conn:
        for name in INPUT_TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, statement_name: str
) -> None:
    """Assert that the result matches the output of the named reference SQL statement."""
    assert_same_rows(
        _to_arrow(result), run_sql(data_dir, crosscheck.statement(statement_name))
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Doubles are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return got == wanted
