"""Access to all warehouse tables by name, under a single root directory."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macroseries import schemas
from macroseries.operators.frames import add_missing_columns
from macroseries.operators.upsert import (
    FEED_AUDIT_COLUMNS,
    INDICATOR_MERGE_RULE,
    REMITTANCE_MERGE_RULE,
    MergeRule,
)
from macroseries.plans.marts import MART_SCHEMAS
from macroseries.plans.staging import CLEAN_CODE_COLUMN, with_clean_code
from macroseries.plans.tables import Tables
from macroseries.session import run_concurrently
from macroseries.sources.tables import read_table, table_path
from macroseries.warehouse.filesystem import FileSystem
from macroseries.warehouse.layouts import (
    BY_AREA,
    BY_LANDED_MONTH,
    BY_PATH,
    UNPARTITIONED,
    TableLayout,
    by_source_and_year,
)
from macroseries.warehouse.scratch import new_scratch_dir
from macroseries.warehouse.table import Table

RAW_TABLES = (INDICATOR_MERGE_RULE.table, REMITTANCE_MERGE_RULE.table)

_RAW_SCHEMAS = {
    INDICATOR_MERGE_RULE.table: {
        **schemas.RAW_INDICATORS_SCHEMA,
        CLEAN_CODE_COLUMN: "string",
        **FEED_AUDIT_COLUMNS,
    },
    REMITTANCE_MERGE_RULE.table: {
        **schemas.RAW_REMITTANCES_SCHEMA,
        **FEED_AUDIT_COLUMNS,
    },
}
_RAW_LAYOUTS = {
    INDICATOR_MERGE_RULE.table: by_source_and_year(CLEAN_CODE_COLUMN, "area_id"),
    REMITTANCE_MERGE_RULE.table: by_source_and_year(
        "frequency", "country_destination", "area_id"
    ),
}
_RAW_KEYS = {
    INDICATOR_MERGE_RULE.table: INDICATOR_MERGE_RULE.key,
    REMITTANCE_MERGE_RULE.table: REMITTANCE_MERGE_RULE.key,
}


class Warehouse:
    """Raw tables, marts, quarantine tables and stream checkpoints under ``root``.

    ``seed_dir`` contains existing ``raw_indicators`` or ``raw_remittances`` input tables, which are
    never modified. Reads of a raw table fall back to its seed until the first write. A seed
    directory with neither table raises ``FileNotFoundError``, because a mistyped path would
    otherwise silently omit all historical data.
    """

    def __init__(
        self, spark: SparkSession, root: str, seed_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self._seeds = {} if seed_dir is None else _read_seeds(spark, seed_dir)
        if seed_dir is not None and not self._seeds:
            raise FileNotFoundError(f"The seed folder {seed_dir} holds no raw table.")

    @classmethod
    def scratch(cls, spark: SparkSession, seed_dir: str | None = None) -> "Warehouse":
        """Create a warehouse in the cluster's shared scratch directory for a one-off run.

        It is seeded with the raw tables in ``seed_dir``, if there are any.
        """
        warehouse = cls(spark, new_scratch_dir(spark, "warehouse"))
        if seed_dir is not None:
            warehouse._seeds = _read_seeds(spark, seed_dir)
        return warehouse

    def table(
        self,
        name: str,
        schema: schemas.Schema,
        key: tuple[str, ...] = (),
        layout: TableLayout = UNPARTITIONED,
    ) -> Table:
        """Return the named table with the given schema, key and layout."""
        return Table(
            self.spark,
            f"{self.root}/{name}",
            schema,
            key,
            layout,
            self._seeds.get(name),
        )

    def raw(self, name: str) -> Table:
        """Return ``raw_indicators`` or ``raw_remittances``, partitioned by source and year."""
        return self.table(name, _RAW_SCHEMAS[name], _RAW_KEYS[name], _RAW_LAYOUTS[name])

    def mart(self, name: str) -> Table:
        """Return one of the four marts, which are updated by area."""
        return self.table(name, MART_SCHEMAS[name], ("area_id",), BY_AREA)

    def rejected_items(self) -> Table:
        """Return the quarantine table for items in landed files. Repeated rejections add no duplicates."""
        key = ("area_id", "source", "file_id", "pos")
        layout = replace(BY_AREA, gathered=True)
        return self.table(
            "quarantine/file_items", schemas.REJECTED_FILE_ITEMS_SCHEMA, key, layout
        )

    def stray_files(self) -> Table:
        """Return the quarantine table for files with unrecognized paths, keyed by path."""
        return self.table(
            "quarantine/stray_files", schemas.UNRECOGNIZED_FILES_SCHEMA, ("path",)
        )

    def rejected_downloads(self) -> Table:
        """Return the quarantine table for sheets loaded by path and their rows, as of each path's last load."""
        return self.table(
            "quarantine/downloads",
            schemas.REJECTED_DOWNLOADS_SCHEMA,
            ("path",),
            BY_PATH,
        )

    def rejected_records(self, feed_name: str) -> Table:
        """Return the quarantine table for ``indicator_records`` or ``remittance_records``, keyed by ``seq``."""
        schema = {**schemas.INPUT_TABLE_SCHEMAS[feed_name], "reject_reason": "string"}
        return self.table(f"quarantine/{feed_name}", schema, ("seq",), BY_LANDED_MONTH)

    def accepted_records(self, feed_name: str, rule: MergeRule) -> Table:
        """Return the table of a feed's accepted records with their storage types, keyed by ``seq``."""
        schema = {**schemas.INPUT_TABLE_SCHEMAS[feed_name], **rule.fields}
        return self.table(f"accepted/{feed_name}", schema, ("seq",), BY_LANDED_MONTH)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a stream or a named load."""
        return f"{self.root}/checkpoints/{job_name}"

    def adopt_seed(self) -> None:
        """Copy seed data into any raw table not yet written, after which the seed is no longer needed."""
        unwritten_tables = (
            table for table in map(self.raw, self._seeds) if not table.is_written()
        )
        run_concurrently(
            self.spark,
            *(partial(table.rewrite, None, table.read()) for table in unwritten_tables),
        )

    def read_raw(self) -> list[DataFrame]:
        """Read the current snapshot of both raw tables, indicators first."""
        return [self.raw(name).read().drop(*FEED_AUDIT_COLUMNS) for name in RAW_TABLES]

    def tables(self) -> Tables:
        """Return the raw tables, staging views and marts. Unmaterialized marts are computed on demand."""
        marts = {name: self.mart(name) for name in MART_SCHEMAS}
        materialized_marts = {
            name: mart.read() for name, mart in marts.items() if mart.exists()
        }
        return Tables(*self.read_raw(), **materialized_marts)


def _read_seeds(spark: SparkSession, seed_dir: str) -> dict[str, DataFrame]:
    fs = FileSystem(spark, seed_dir)
    return {
        name: add_missing_columns(
            with_clean_code(read_table(spark, seed_dir, name)), FEED_AUDIT_COLUMNS
        )
        for name in RAW_TABLES
        if fs.exists(table_path(seed_dir, name))
    }
