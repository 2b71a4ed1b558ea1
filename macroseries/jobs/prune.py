"""Prune the landed files to those required for a full reload.

Every fetch repeats a series' history, so most files are entirely superseded by later ones. A file
is retained as long as it holds the latest version of at least one observation.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from macroseries.functions.cases import case_when
from macroseries.operators.frames import union_all
from macroseries.operators.saved import Saved
from macroseries.schemas import INPUT_TABLE_SCHEMAS
from macroseries.session import run_concurrently
from macroseries.sources import cubes, items, pages, sheets
from macroseries.sources.landing import LandedFiles, identified
from macroseries.sources.tables import table_path
from macroseries.vocabulary import START_YEAR
from macroseries.warehouse.filesystem import FileSystem
from macroseries.warehouse.scratch import temporary_working_dir, write_through

_OBSERVATION_KEY = ("area_id", "series_code", "period_date")


def prune_files(
    files: LandedFiles, target: str, start_year: int = START_YEAR
) -> DataFrame:
    """Copy the retained files, unchanged, and the catalog to a new directory of input tables.

    For the same catalog and start year, rebuilding from ``target`` gives the same rows as rebuilding
    from all files. The landed files are not modified. A non-empty ``target`` raises an error.

    Returns the :func:`classify_files` results for all three tables, tagged with ``table_name``.
    """
    spark = files.catalog.sparkSession
    if FileSystem(spark, target).names_in(target):
        raise FileExistsError(
            f"Pruned files go to a new folder, but {target} is in use."
        )

    def prune_table(
        table_name: str, files_df: DataFrame, observations_df: DataFrame
    ) -> DataFrame:
        with temporary_working_dir(spark) as temp_dir:
            keys_df = write_through(
                observations_df.select("file_id", *_OBSERVATION_KEY), temp_dir
            )
            classified_df = write_through(classify_files(files_df, keys_df))
            retained_ids = Saved(
                classified_df.filter("verdict = 'keep'").select("file_id"), temp_dir
            )
            retained_df = retained_ids.join_to(files_df, ["file_id"], "left_semi")
            retained_df.select(*INPUT_TABLE_SCHEMAS[table_name]).write.parquet(
                table_path(target, table_name)
            )
        return classified_df.select(lit(table_name).alias("table_name"), "*")

    tables = _get_files_with_items(files, start_year)
    classified_dfs = run_concurrently(
        spark,
        *(partial(prune_table, table_name, *dfs) for table_name, dfs in tables.items()),
    )
    files.catalog.write.parquet(table_path(target, "series_catalog"))
    return union_all(classified_dfs)


def classify_files(files_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Count each file's observations (``figures``) and latest versions (``winners``), and classify it.

    The ``verdict`` is ``keep`` if the file holds the latest version of any observation,
    ``superseded`` if it holds only older versions, and ``unused`` if it holds none. Latest versions
    are found with ``groupBy``, so partial aggregation shrinks often-fetched areas before the shuffle.
    """
    latest_df = observations_df.groupBy(*_OBSERVATION_KEY).agg(
        expr("max(file_id) AS file_id")
    )
    dfs_by_role = {"file": files_df, "figure": observations_df, "winner": latest_df}
    tagged_df = union_all(
        df.select("file_id", "area_id", lit(role).alias("role"))
        for role, df in dfs_by_role.items()
    )
    verdict = case_when(
        {"keep": "winners > 0", "superseded": "figures > 0"}, otherwise="unused"
    )
    return (
        tagged_df.groupBy("file_id", "area_id")
        .agg(
            expr("count_if(role = 'figure') AS figures"),
            expr("count_if(role = 'winner') AS winners"),
        )
        .withColumn("verdict", verdict)
    )


def _get_files_with_items(
    files: LandedFiles, start_year: int
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Map each input table to its files and the parsed items that a load would use."""
    page_files_df, cube_files_df, sheet_files_df = map(
        identified, (files.pages, files.cubes, files.sheets)
    )
    page_points_df = pages.validate_points(page_files_df, files.catalog, start_year)
    cube_cells_df = cubes.validate_series(cube_files_df, files.catalog)
    sheet_rows_df = sheets.validate_rows(sheet_files_df, start_year)
    return {
        "indicator_pages": (
            page_files_df,
            pages.filter_candidate_points(page_points_df, start_year),
        ),
        "stat_cubes": (cube_files_df, items.accepted(cube_cells_df)),
        "remittance_sheets": (sheet_files_df, items.accepted(sheet_rows_df)),
    }
