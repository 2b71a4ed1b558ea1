"""Reader for the statistics office's JSON-stat cubes: named dimensions and a flat value array.

JSON objects are parsed as maps to preserve key order. A lexicographic sort would reorder member
codes such as 9, 10 and 11.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    isnotnull,
    map_keys,
    map_values,
    transform,
    try_element_at,
)

from macroseries.functions.cases import case_when
from macroseries.functions.numbers import is_invalid_number, parse_decimal
from macroseries.functions.periods import parse_period
from macroseries.operators.layout import prevent_filter_pushdown
from macroseries.schemas import VALUE
from macroseries.sources import items
from macroseries.sources.catalog import enrich_files
from macroseries.sources.documents import (
    JSON_OBJECT_TYPE,
    parse_json_members,
    with_parsed_document,
)
from macroseries.vocabulary import PSA

# Patterns that identify time and geography dimensions by name, matched case-insensitively.
_TIME_DIMENSION_PATTERN = "time|year|month|period"
_GEOGRAPHY_DIMENSION_PATTERN = "geo|location"


def validate_series(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extract the area-level series from each data cube and validate its items.

    Time labels are zipped with the leading values. These belong to the first geography only if
    time is the fastest-varying dimension; :func:`audit_layout` flags the cubes where it isn't.
    """
    label_value_pairs = expr(
        """posexplode_outer(slice(arrays_zip(labels, cells), 1,
                                  least(array_size(labels), array_size(cells)))) AS (pos, pair)"""
    )
    series = (
        _parse_cubes(enrich_files(_filter_by_doc_kind(files, "data"), catalog, PSA))
        .withColumn("labels", map_values("labels"))
        .select("*", label_value_pairs)
        .selectExpr(
            "file_id",
            "pos",
            "area_id",
            "country_code",
            "readable",
            "source",
            "series_code",
            "series_name",
            "frequency",
            "unit",
            "pair.labels AS period_text",
            "pair.cells AS value_text",
        )
        .withColumns(
            {
                "period_date": parse_period("period_text"),
                "value": parse_decimal("value_text", VALUE),
            }
        )
    )
    validated = items.with_reject_reason(
        series,
        {
            **items.FILE_REJECT_RULES,
            "unlisted_series": "series_name IS NULL",
            "bad_date": "period_date IS NULL",
            "invalid_value": is_invalid_number("value_text", "value"),
        },
    )
    return validated.drop("readable")


def select_members(files: DataFrame) -> DataFrame:
    """Return the dimension members to request, based on the metadata files.

    Selects the first member of each geography dimension and all members of the other dimensions.
    """
    return (
        _parse_member_selections(files)
        .selectExpr(
            "*", "posexplode(arrays_zip(names, wanted)) AS (dimension_pos, dimension)"
        )
        .selectExpr(
            "*",
            "dimension.names AS dimension_name",
            "posexplode(dimension.wanted) AS (member_pos, member_code)",
        )
        .select(
            "file_id",
            "dimension_pos",
            "member_pos",
            "area_id",
            "series_code",
            "dimension_name",
            "member_code",
        )
    )


def build_requests(files: DataFrame) -> DataFrame:
    """Build the JSON request body for the selected members of each readable metadata file."""
    query = """zip_with(names, wanted, (name, codes) -> named_struct(
        'code', name, 'selection', named_struct('filter', 'item', 'values', codes)))"""
    body = f"named_struct('query', {query}, 'response', named_struct('format', 'json-stat'))"
    requests = _parse_member_selections(files).selectExpr(
        "file_id",
        "area_id",
        "series_code",
        f"IF(array_size(names) > 0, to_json({body}), NULL) AS request_body",
    )
    return prevent_filter_pushdown(requests, "request_body").filter(
        "request_body IS NOT NULL"
    )


def audit_layout(files: DataFrame) -> DataFrame:
    """Report whether :func:`validate_series` would skip or misread each data cube."""
    verdict = case_when(
        {
            "unreadable": "NOT readable",
            "no_time": "time_dimension IS NULL",
            "no_labels": "labels IS NULL OR size(labels) = 0",
            "wrong_length": "value_count != cell_count",
            "time_not_last": "exists(members_after_time, codes -> size(codes) > 1)",
        },
        otherwise="ok",
    )
    return (
        _parse_cubes(_filter_by_doc_kind(files, "data"))
        .withColumn(
            "value_count", expr("IF(readable, coalesce(array_size(cells), 0), NULL)")
        )
        .withColumn("verdict", verdict)
        .select(
            "file_id",
            "area_id",
            "series_code",
            "time_dimension",
            "value_count",
            "verdict",
        )
    )


def flatten_cells(files: DataFrame) -> DataFrame:
    """Explode data cubes into one row per cell, with its member codes and period.

    Cubes whose dimension sizes don't match their number of values are skipped.
    """
    # One path per cell, the last dimension varying fastest. Each starts with the separator.
    member_paths = """aggregate(members, array(''), (paths, codes) ->
        flatten(transform(paths, path -> transform(codes, code -> concat(path, '|', code)))))"""
    has_valid_shape = (
        "array_size(names) > 0 AND cell_count > 0 AND cell_count = array_size(cells)"
    )
    time_labels = expr("""IF(map_keys(labels) = time_members, map_values(labels),
              transform(time_members, code -> labels[code]))""")
    return (
        _parse_cubes(_filter_by_doc_kind(files, "data"))
        .withColumns(
            {
                "paths": expr(f"IF({has_valid_shape}, {member_paths}, NULL)"),
                "periods": transform(time_labels, parse_period),
                "time_stride": _count_combinations("members_after_time").try_cast(
                    "bigint"
                ),
            }
        )
        .selectExpr("*", "posexplode(arrays_zip(paths, cells)) AS (pos, cell)")
        .withColumn("value", parse_decimal("cell.cells", VALUE))
        .selectExpr(
            "file_id",
            "pos",
            "area_id",
            "series_code",
            "substring(cell.paths, 2) AS member_codes",
            "get(periods, int(pos DIV time_stride % array_size(periods))) AS period_date",
            "value",
        )
    )


def _filter_by_doc_kind(files: DataFrame, doc_kind: str) -> DataFrame:
    return files.filter(col("doc_kind") == doc_kind)


def _parse_member_selections(files: DataFrame) -> DataFrame:
    selected_members = f"""zip_with(names, members, (name, codes) ->
        IF(lower(name) RLIKE '{_GEOGRAPHY_DIMENSION_PATTERN}', slice(codes, 1, 1), codes)) AS wanted"""
    return _parse_cubes(_filter_by_doc_kind(files, "metadata")).selectExpr(
        "*", selected_members
    )


def _parse_cubes(files: DataFrame) -> DataFrame:
    """Parse each cube into columns. Spark prunes the ones that the caller doesn't use.

    Each nesting level is parsed separately, so a type mismatch affects only that JSON member.
    """

    def parse_category(dimension: Column, field: str) -> Column:
        text = try_element_at("dimensions", dimension)
        return from_json(text, f"category struct<{field}: {JSON_OBJECT_TYPE}>")[
            "category"
        ][field]

    def get_member_codes(dimension: Column) -> Column:
        return coalesce(map_keys(parse_category(dimension, "index")), array())

    time_dimension = (
        f"get(filter(names, name -> lower(name) RLIKE '{_TIME_DIMENSION_PATTERN}'), 0)"
    )
    time_pos = "int(array_position(names, time_dimension))"
    return (
        with_parsed_document(files, JSON_OBJECT_TYPE)
        .withColumns(
            {
                "readable": isnotnull("document"),
                "dataset": parse_json_members(
                    col("document")["dataset"], JSON_OBJECT_TYPE
                ),
            }
        )
        .selectExpr("*", "IF(size(dataset) > 0, dataset, document) AS content")
        .withColumns(
            {
                "dimensions": parse_json_members(
                    col("content")["dimension"], JSON_OBJECT_TYPE
                ),
                "cells": expr("from_json(content['value'], 'array<string>')"),
            }
        )
        .selectExpr("*", "from_json(dimensions['id'], 'array<string>') AS names")
        .selectExpr("*", f"{time_dimension} AS time_dimension")
        .withColumns(
            {
                "labels": parse_category(col("time_dimension"), "label"),
                "members": transform("names", get_member_codes),
            }
        )
        .withColumns(
            {
                "cell_count": _count_combinations("members"),
                "time_members": expr(f"get(members, {time_pos} - 1)"),
                "members_after_time": expr(
                    f"slice(members, {time_pos} + 1, size(members))"
                ),
            }
        )
    )


def _count_combinations(member_lists: str) -> Column:
    """Return the product of the list sizes, as a double to avoid overflow on very large cubes."""
    return expr(
        f"aggregate({member_lists}, 1D, (product, codes) -> product * size(codes))"
    )
