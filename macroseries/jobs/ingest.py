"""Ingest landed files into the raw tables and optionally rebuild the marts.

Files are parsed once into a materialized table that both the quarantine and merge steps read.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from macroseries.jobs.merge import Extent, MergeCounts, merge
from macroseries.jobs.transform import transform
from macroseries.operators.frames import create_empty_df, union_all
from macroseries.operators.upsert import (
    INDICATOR_MERGE_RULE,
    REMITTANCE_MERGE_RULE,
    Batch,
    LoadTime,
    MergeRule,
)
from macroseries.session import run_concurrently
from macroseries.sources import cubes, items, pages, sheets
from macroseries.sources.landing import LandedFiles, identified, get_unrecognized_files
from macroseries.vocabulary import BSP, PSA, PUBLISHERS, START_YEAR, WORLD_BANK
from macroseries.warehouse.journal import Journal
from macroseries.warehouse.scratch import temporary_working_dir, write_through
from macroseries.warehouse.store import RAW_TABLES, Warehouse

log = logging.getLogger(__name__)

LoadCounts = dict[str, dict[str, MergeCounts]]
"""Merge counts for a run, keyed by raw table and then by publisher."""


@dataclass(frozen=True)
class LoadOptions:
    """Options that select the publishers, target raw tables and start year for a load.

    A load with a ``name`` checkpoints its progress to a journal in the warehouse, and a rerun with
    the same name skips completed steps. Use a new name for each new set of files.
    """

    loaded_at: LoadTime = None
    sources: Collection[str] = PUBLISHERS
    tables: Collection[str] = RAW_TABLES
    start_year: int = START_YEAR
    name: str | None = None

    def __post_init__(self) -> None:
        for selected, allowed in (
            (self.sources, PUBLISHERS),
            (self.tables, RAW_TABLES),
        ):
            if not selected or not set(selected) <= set(allowed):
                raise ValueError(
                    f"Choose from {', '.join(allowed)}; got {list(selected)}."
                )


@dataclass(frozen=True)
class SourceBatch:
    """One publisher's parsed data: valid records keyed by merge rule, and rejected items."""

    records: Mapping[MergeRule, DataFrame]
    rejected: DataFrame


def ingest(
    warehouse: Warehouse,
    files: LandedFiles,
    options: LoadOptions,
    skip_marts: bool = False,
) -> LoadCounts:
    """Run the daily pipeline: :func:`load` the files, log row counts, then rebuild the marts."""
    counts = load(warehouse, files, options)
    for table in RAW_TABLES:
        log.info("%s holds %d rows", table, Extent.of(warehouse.raw(table)).rows)
    if not skip_marts:
        transform(warehouse)
    return counts


def load(warehouse: Warehouse, files: LandedFiles, options: LoadOptions) -> LoadCounts:
    """Merge the files' valid records into the raw tables and quarantine the rest.

    Each table is committed independently, and the merge is idempotent. Rerun the load after an
    interruption.
    """
    if options.name:
        scope = "-".join([*sorted(set(options.sources)), str(options.start_year)])
        journal_dir = warehouse.checkpoint(f"loads/{options.name}/{scope}")
        return _load(warehouse, files, options, journal_dir)
    with temporary_working_dir(warehouse.spark) as journal_dir:
        return _load(warehouse, files, options, journal_dir)


def rebuild(
    warehouse: Warehouse,
    files: LandedFiles,
    options: LoadOptions,
    confirm: bool = False,
) -> LoadCounts:
    """Rebuild the raw tables from the files alone. Truncating existing tables requires ``confirm``.

    A rebuild always starts from scratch, so it does not persist a journal.
    """
    reset(warehouse, confirm)
    return load(warehouse, files, replace(options, name=None))


def reset(warehouse: Warehouse, confirm: bool = False) -> None:
    """Truncate the existing raw tables. Raises ``ValueError`` if any exist and ``confirm`` is false.

    Streams and named loads keep their checkpoints, so they don't reprocess old input.
    """
    existing_tables = [
        table for table in map(warehouse.raw, RAW_TABLES) if table.exists()
    ]
    if existing_tables and not confirm:
        raise ValueError("The warehouse has raw tables. Confirm to discard their rows.")
    for table in existing_tables:
        table.replace(create_empty_df(warehouse.spark, table.schema))


def quarantine_strays(warehouse: Warehouse, files: DataFrame) -> None:
    """Quarantine files in a directory tree whose paths are not recognized, and log a warning."""
    unrecognized_df = get_unrecognized_files(files)
    if unrecognized_df is None:
        return
    with temporary_working_dir(warehouse.spark) as temp_dir:
        unrecognized_df = write_through(unrecognized_df, temp_dir)
        if count := unrecognized_df.count():
            warehouse.stray_files().update(unrecognized_df)
            log.warning("Quarantined %d files whose paths don't identify them", count)


def _load(
    warehouse: Warehouse, files: LandedFiles, options: LoadOptions, journal_dir: str
) -> LoadCounts:
    journal = Journal(warehouse.spark, journal_dir)
    readers = (
        reader for source, reader in _READERS.items() if source in options.sources
    )
    source_batches = run_concurrently(
        warehouse.spark,
        *(partial(reader, files, options.start_year, journal) for reader in readers),
    )
    counts: LoadCounts = {}

    def merge_table(rule: MergeRule) -> None:
        record_dfs = [
            source_batch.records[rule]
            for source_batch in source_batches
            if rule in source_batch.records
        ]
        if record_dfs:
            batch = Batch(
                rule, union_all(record_dfs), items.FILE_ORDER, items.FILE_FEED
            )
            counts[rule.table] = merge(warehouse, batch, options.loaded_at)

    def quarantine() -> None:
        warehouse.rejected_items().update(
            union_all(source_batch.rejected for source_batch in source_batches)
        )
        files_by_source = {PSA: files.cubes, BSP: files.sheets, WORLD_BANK: files.pages}
        for source in options.sources:
            quarantine_strays(warehouse, files_by_source[source])

    steps = {"quarantine": quarantine}
    for rule in (INDICATOR_MERGE_RULE, REMITTANCE_MERGE_RULE):
        if rule.table in options.tables:
            steps[rule.table] = partial(merge_table, rule)
    run_concurrently(
        warehouse.spark, *(partial(journal.once, *step) for step in steps.items())
    )
    return counts


def _read_cubes(files: LandedFiles, _start_year: int, journal: Journal) -> SourceBatch:
    validated_df = journal.table(
        "cubes", cubes.validate_series(identified(files.cubes), files.catalog)
    )
    return SourceBatch(
        {INDICATOR_MERGE_RULE: items.indicator_records(validated_df)},
        items.rejected_items(validated_df),
    )


def _read_sheets(files: LandedFiles, start_year: int, journal: Journal) -> SourceBatch:
    validated_df = journal.table(
        "sheets", sheets.validate_rows(identified(files.sheets), start_year)
    )
    records = {REMITTANCE_MERGE_RULE: sheets.remittance_records(validated_df)}
    return SourceBatch(records, items.rejected_items(validated_df))


def _read_pages(files: LandedFiles, start_year: int, journal: Journal) -> SourceBatch:
    points_df = pages.validate_points(
        identified(files.pages), files.catalog, start_year
    )
    validated_df = journal.table("pages", points_df)
    annual_df = journal.table(
        "years",
        pages.validate_annual_remittances(
            pages.get_latest_measures(validated_df, start_year)
        ),
    )
    records = {
        INDICATOR_MERGE_RULE: pages.indicator_records(validated_df),
        REMITTANCE_MERGE_RULE: pages.remittance_records(annual_df),
    }
    return SourceBatch(
        records,
        pages.get_rejected_points(validated_df).union(
            pages.get_rejected_years(annual_df)
        ),
    )


_READERS: Mapping[str, Callable[[LandedFiles, int, Journal], SourceBatch]] = {
    PSA: _read_cubes,
    BSP: _read_sheets,
    WORLD_BANK: _read_pages,
}
