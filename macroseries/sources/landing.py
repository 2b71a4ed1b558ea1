"""Readers for landed files, stored either as table rows or in a directory tree.

In a directory tree, Hive-style ``column=value`` directories hold the request parameters. The file
name is the ``file_id``, which increases with every file that a publisher issues::

    pages/area_id=7/country_code=PH/series_code=NY.GDP.MKTP.CD/fetch_id=3/page_no=1/41.json
    cubes/area_id=7/country_code=PH/series_code=CPI_ALL_ITEMS/doc_kind=data/42.json
    sheets/area_id=7/43.csv

A file whose path lacks any of these values is unrecognized. Its row is kept, with a null body and
a non-null ``stray`` column, so that a load can quarantine it.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif, regexp_extract

from macroseries import schemas
from macroseries.functions.cases import case_when
from macroseries.operators.frames import create_empty_df
from macroseries.operators.layout import spread
from macroseries.sources.tables import (
    ALL_DAYS,
    DayRange,
    file_stream_options,
    read_optional_table,
)
from macroseries.warehouse.filesystem import FileSystem

log = logging.getLogger(__name__)

# The subdirectory of the landing directory that holds each table's files.
LANDING_SUBDIRS = {
    "indicator_pages": "pages",
    "stat_cubes": "cubes",
    "remittance_sheets": "sheets",
}

_BINARY_FILE_SOURCE = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": True,
    "ignoreMissingFiles": True,
}


@dataclass(frozen=True)
class LandedFiles:
    """Each publisher's landed files, one row per file, and the catalog of loadable series."""

    pages: DataFrame
    cubes: DataFrame
    sheets: DataFrame
    catalog: DataFrame

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
    ) -> "LandedFiles":
        """Read the files for ``days`` from input tables. A missing table is treated as empty."""
        files = (
            read_landed_table(spark, data_dir, name, days) for name in LANDING_SUBDIRS
        )
        return cls(
            *files, catalog=read_optional_table(spark, data_dir, "series_catalog")
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, root: str, catalog: DataFrame
    ) -> "LandedFiles":
        """Read the files from the ``pages``, ``cubes`` and ``sheets`` directories in ``root``."""
        files = (
            read_landed_folder(
                spark, f"{root}/{subdir}", schemas.INPUT_TABLE_SCHEMAS[name]
            )
            for name, subdir in LANDING_SUBDIRS.items()
        )
        return cls(*files, catalog=catalog)

    def with_sheets_from(
        self, path: str | None, area_id: int | None = None
    ) -> "LandedFiles":
        """Return a copy with the sheets read from ``path``, a directory or a single file, if given.

        ``area_id`` is the default for paths that don't specify one. A single file may have any
        name. A non-numeric name gets ``file_id`` 0, so any numbered sheet takes precedence over it
        in a stream.
        """
        if path is None:
            return self
        spark = self.sheets.sparkSession
        is_file = FileSystem(spark, path).is_file(path)
        defaults = {"area_id": area_id, "file_id": 0 if is_file else None}
        sheets = read_landed_folder(
            spark, path, schemas.REMITTANCE_SHEETS_SCHEMA, **defaults
        )
        return replace(self, sheets=sheets)


def read_landed_table(
    spark: SparkSession, data_dir: str, table_name: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Read a table of landed files, partitioned for parallel parsing."""
    return spread(read_optional_table(spark, data_dir, table_name, days))


def read_landed_folder(
    spark: SparkSession, folder: str, schema: schemas.Schema, **defaults: int | None
) -> DataFrame:
    """Read a directory tree as rows of a landed table. A missing directory is treated as empty.

    ``defaults`` supplies values for identifying columns that are missing from a path.
    """
    if not FileSystem(spark, folder).exists(folder):
        log.warning("There is no %s; taking it as empty", folder)
        return create_empty_df(spark, schema)
    return _to_landed_rows(
        spark.read.load(folder, **_BINARY_FILE_SOURCE), schema, defaults
    )


def stream_landed_folder(
    spark: SparkSession, root: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files added to a table's landing directory, which need not exist yet."""
    # Spark requires a literal path to exist, but accepts a glob pattern with no matches yet.
    pattern = f"{root}/{{{LANDING_SUBDIRS[table_name]}}}"
    files = spark.readStream.load(
        pattern, **_BINARY_FILE_SOURCE, **file_stream_options(files_per_batch)
    )
    return _to_landed_rows(files, schemas.INPUT_TABLE_SCHEMAS[table_name], {})


def identified(files: DataFrame) -> DataFrame:
    """Filter out files with unrecognized paths."""
    return (
        files.filter("stray IS NULL").drop("stray")
        if "stray" in files.columns
        else files
    )


def get_unrecognized_files(files: DataFrame) -> DataFrame | None:
    """Return the unrecognized files, each with the first value missing from its path.

    Returns None if the files were read from a table.
    """
    return (
        files.filter("stray IS NOT NULL").select("stray.*")
        if "stray" in files.columns
        else None
    )


def _to_landed_rows(
    files: DataFrame, schema: schemas.Schema, defaults: Mapping[str, int | None]
) -> DataFrame:
    path_columns = {
        name: coalesce(
            _extract_path_value(name).try_cast(data_type), lit(defaults.get(name))
        )
        for name, data_type in schema.items()
        if name not in ("landed_at", "body")
    }
    reject_reason = case_when(
        {f"no_{name}_in_path": isnull(name) for name in path_columns}
    )
    enriched = files.withColumns({**path_columns, "landed_at": col("modificationTime")})
    return enriched.withColumn("reject_reason", reject_reason).selectExpr(
        *path_columns,
        "landed_at",
        "IF(reject_reason IS NULL, make_valid_utf8(string(content)), NULL) AS body",
        "IF(reject_reason IS NULL, NULL, struct(path, landed_at, reject_reason)) AS stray",
    )


def _extract_path_value(name: str) -> Column:
    pattern = (
        r"/([0-9]+)\.[A-Za-z]+\z" if name == "file_id" else rf"\A.*/{name}=([^/]+)/"
    )
    return nullif(regexp_extract("path", pattern, 1), lit(""))
