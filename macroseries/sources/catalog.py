"""Lookups against the catalog of series that may be loaded.

The joins use no broadcast hint: Spark auto-broadcasts the catalog as long as its files are small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit

from macroseries.functions.text import normalize_code


def enrich_files(files: DataFrame, catalog: DataFrame, source: str) -> DataFrame:
    """Add ``source`` and left-join that source's catalog entries on ``series_code``."""
    entries = catalog.filter(col("source") == source).drop("source")
    return files.join(entries, "series_code", "left").withColumn("source", lit(source))


def enrich_records(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Normalize each record's series code and add its catalog name, unit and frequency.

    ``known`` is true only if both the source and the series code match a catalog entry.
    """
    entries = catalog.selectExpr(
        "source",
        "series_code",
        "true AS known",
        "series_name AS catalog_name",
        "unit AS catalog_unit",
        "frequency AS catalog_frequency",
    )
    return (
        records.withColumn("series_code", normalize_code("series_code"))
        .join(entries, ["source", "series_code"], "left")
        .withColumns(
            {
                "known": isnotnull("known"),
                "frequency_agrees": expr(
                    "IF(known, frequency <=> catalog_frequency, NULL)"
                ),
            }
        )
    )
