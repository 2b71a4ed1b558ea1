"""Explicit schemas for the input and stored tables. No job uses schema inference."""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

VALUE = "decimal(20,6)"
USD_TYPE = "decimal(20,2)"
GDP_SHARE_TYPE = "decimal(10,4)"
BILLIONS_TYPE = "decimal(18,3)"
TWO_DECIMALS_TYPE = "decimal(28,2)"
WIDE_DECIMAL_TYPE = "decimal(32,6)"

SERIES_CATALOG_SCHEMA = {
    "series_code": "string",
    "source": "string",
    "series_name": "string",
    "unit": "string",
    "frequency": "string",
    "measure": "string",
}

INDICATOR_FIELDS = {
    "source": "string",
    "series_code": "string",
    "series_name": "string",
    "period_date": "date",
    "frequency": "string",
    "value": VALUE,
    "unit": "string",
    "country_code": "string",
    "notes": "string",
}
REMITTANCE_FIELDS = {
    "source": "string",
    "period_date": "date",
    "frequency": "string",
    "remittance_usd": USD_TYPE,
    "remittance_pct_gdp": GDP_SHARE_TYPE,
    "country_destination": "string",
    "ofw_count": "int",
    "notes": "string",
}


def _build_raw_schema(fields: Schema) -> Schema:
    return {"id": "bigint", "area_id": "bigint", **fields, "loaded_at": "timestamp"}


def _build_feed_schema(fields: Schema) -> Schema:
    string_fields = dict.fromkeys(fields, "string")
    return {
        "seq": "bigint",
        "area_id": "bigint",
        **string_fields,
        "landed_at": "timestamp",
    }


RAW_INDICATORS_SCHEMA = _build_raw_schema(INDICATOR_FIELDS)
RAW_REMITTANCES_SCHEMA = _build_raw_schema(REMITTANCE_FIELDS)
INDICATOR_RECORDS_SCHEMA = _build_feed_schema(INDICATOR_FIELDS)
REMITTANCE_RECORDS_SCHEMA = _build_feed_schema(REMITTANCE_FIELDS)

INDICATOR_PAGES_SCHEMA = {
    "file_id": "bigint",
    "area_id": "bigint",
    "country_code": "string",
    "series_code": "string",
    "fetch_id": "bigint",
    "page_no": "int",
    "landed_at": "timestamp",
    "body": "string",
}
STAT_CUBES_SCHEMA = {
    "file_id": "bigint",
    "area_id": "bigint",
    "country_code": "string",
    "series_code": "string",
    "doc_kind": "string",
    "landed_at": "timestamp",
    "body": "string",
}
REMITTANCE_SHEETS_SCHEMA = {
    "file_id": "bigint",
    "area_id": "bigint",
    "landed_at": "timestamp",
    "body": "string",
}

INPUT_TABLE_SCHEMAS: Mapping[str, Schema] = {
    "series_catalog": SERIES_CATALOG_SCHEMA,
    "raw_indicators": RAW_INDICATORS_SCHEMA,
    "raw_remittances": RAW_REMITTANCES_SCHEMA,
    "indicator_records": INDICATOR_RECORDS_SCHEMA,
    "remittance_records": REMITTANCE_RECORDS_SCHEMA,
    "indicator_pages": INDICATOR_PAGES_SCHEMA,
    "stat_cubes": STAT_CUBES_SCHEMA,
    "remittance_sheets": REMITTANCE_SHEETS_SCHEMA,
}

# Rejected points, cells and rows of landed files. ``pos`` is null for a file-level rejection.
REJECTED_FILE_ITEMS_SCHEMA = {
    "source": "string",
    "file_id": "bigint",
    "pos": "int",
    "area_id": "bigint",
    "series_code": "string",
    "period_text": "string",
    "value_text": "string",
    "reject_reason": "string",
}

# Files in a landing directory that were skipped because their path lacks required metadata.
UNRECOGNIZED_FILES_SCHEMA = {
    "path": "string",
    "landed_at": "timestamp",
    "reject_reason": "string",
}

# Downloaded files to load. For duplicate keys, the file with the higher position takes precedence.
DOWNLOAD_LIST_SCHEMA = {"position": "bigint", "path": "string", "area_id": "bigint"}

# Rejected rows of downloaded sheets. ``pos`` is null for a file-level rejection.
REJECTED_DOWNLOADS_SCHEMA = {
    "path": "string",
    "pos": "int",
    "area_id": "bigint",
    "period_text": "string",
    "value_text": "string",
    "reject_reason": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
