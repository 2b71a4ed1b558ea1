"""Load downloaded sheets from a list of paths and report the status of each file."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from macroseries.functions.cases import case_when
from macroseries.jobs.merge import merge
from macroseries.operators.areas import AreaSet
from macroseries.operators.frames import union_all
from macroseries.operators.saved import Saved
from macroseries.operators.upsert import REMITTANCE_MERGE_RULE, Batch, LoadTime
from macroseries.schemas import DOWNLOAD_LIST_SCHEMA, REJECTED_DOWNLOADS_SCHEMA
from macroseries.session import run_concurrently
from macroseries.sources import items, sheets
from macroseries.sources.listed import read_listed_files
from macroseries.vocabulary import ALL_DESTINATIONS, BSP, START_YEAR
from macroseries.warehouse.lookup import Lookup, find_rows
from macroseries.warehouse.scratch import temporary_working_dir, write_through
from macroseries.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Downloads use a separate feed because list positions are not comparable with landed file order.
_FEED_NAME = "downloads"

_IS_QUARANTINED = "status IN ('no_area', 'no_records')"
_COUNT_CONDITIONS = {
    "records": "was_stored IS NULL",
    "inserted": "NOT was_stored",
    "updated": "was_stored",
}


def load_sheets(
    warehouse: Warehouse,
    downloads_df: DataFrame,
    loaded_at: LoadTime = None,
    start_year: int = START_YEAR,
) -> DataFrame:
    """Merge the listed sheets into the remittance table as one batch, reading each file once.

    ``downloads_df`` has a unique ``position``, a ``path`` and an ``area_id``. Records are
    deduplicated by area and month, keeping the last row of the last file. Missing files only log a
    warning. Skipped rows and files with no area or no records are quarantined by path.

    Returns the list with each file's ``status`` (``missing``, ``no_area``, ``no_records`` or
    ``loaded``) and its ``records``, ``inserted``, ``updated`` and ``superseded`` counts.
    """
    with temporary_working_dir(warehouse.spark) as temp_dir:
        files_df = write_through(read_listed_files(downloads_df), temp_dir).withColumn(
            "file_id", col("position")
        )
        readable_df = files_df.filter("area_id IS NOT NULL AND body IS NOT NULL")
        validated_df = write_through(
            sheets.validate_rows(readable_df, start_year), temp_dir
        )
        batch = Batch(
            REMITTANCE_MERGE_RULE,
            sheets.remittance_records(validated_df),
            items.FILE_ORDER,
            _FEED_NAME,
        )
        pre_merge_df = find_rows(
            warehouse, Lookup(REMITTANCE_MERGE_RULE.table, BSP, ALL_DESTINATIONS)
        )

        def report_and_quarantine() -> DataFrame:
            existing_df = AreaSet(batch.records, temp_dir).restrict(pre_merge_df)
            report_df = _save_and_warn(
                _build_report(files_df, _get_merge_outcomes(batch.records, existing_df))
            )
            rejected_df = write_through(
                _get_rejected_downloads(report_df, validated_df), temp_dir
            )
            warehouse.rejected_downloads().update(
                rejected_df, report_df.filter("status != 'missing'")
            )
            return report_df

        report_df, _ = run_concurrently(
            warehouse.spark,
            report_and_quarantine,
            partial(merge, warehouse, batch, loaded_at),
        )
    return report_df


def _get_merge_outcomes(records_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return one row per record, plus one per batch key with its latest file and ``was_stored``."""
    merge_key = REMITTANCE_MERGE_RULE.key
    combined_df = union_all(
        [records_df.select(*merge_key, "file_id"), existing_df.select(*merge_key, "id")]
    )
    latest_df = combined_df.groupBy(*merge_key).agg(
        expr("max(file_id) AS file_id"), expr("count(id) > 0 AS was_stored")
    )
    upserted_df = latest_df.filter("file_id IS NOT NULL").select(
        "file_id", "was_stored"
    )
    return union_all([records_df.select("file_id"), upserted_df])


def _build_report(files_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    counts_df = outcomes_df.groupBy("file_id").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _COUNT_CONDITIONS.items()
        )
    )
    failure_conditions = {
        "missing": "is_absent",
        "no_area": "area_id IS NULL",
        "no_records": "records = 0",
    }
    return (
        files_df.selectExpr(
            *DOWNLOAD_LIST_SCHEMA, "file_id", "body IS NULL AS is_absent"
        )
        .join(counts_df, "file_id", "left")
        .fillna(0, list(_COUNT_CONDITIONS))
        .withColumn("status", case_when(failure_conditions, otherwise="loaded"))
        .withColumn("superseded", expr("records - inserted - updated"))
        .select(*DOWNLOAD_LIST_SCHEMA, "status", *_COUNT_CONDITIONS, "superseded")
    )


def _save_and_warn(report_df: DataFrame) -> DataFrame:
    is_missing = col("status") == "missing"
    saved_report = Saved(
        report_df,
        missing=count_if(is_missing),
        example=F.min(when(is_missing, col("path"))),
        quarantined=count_if(expr(_IS_QUARANTINED)),
    )
    if missing_count := saved_report.totals["missing"]:
        log.warning(
            "%d listed files are missing, such as %s",
            missing_count,
            saved_report.totals["example"],
        )
    if quarantined_count := saved_report.totals["quarantined"]:
        log.warning(
            "Quarantined %d files that have no area or give no record",
            quarantined_count,
        )
    return saved_report.rows


def _get_rejected_downloads(report_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    rejected_files_df = report_df.filter(_IS_QUARANTINED).selectExpr(
        "path", "area_id", "status AS reject_reason"
    )
    paths_df = report_df.selectExpr("position AS file_id", "path")
    rejected_rows_df = (
        items.rejected_items(validated_df)
        .filter("pos IS NOT NULL")
        .join(paths_df, "file_id")
    )
    return union_all(
        [rejected_rows_df.select(*REJECTED_DOWNLOADS_SCHEMA), rejected_files_df]
    ).distinct()
