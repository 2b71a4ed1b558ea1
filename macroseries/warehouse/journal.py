"""Track a job's completed steps so that it can resume after a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from macroseries.warehouse.filesystem import FileSystem
from macroseries.warehouse.table import Table


class Journal:
    """Completion markers and intermediate tables under ``journal_dir``. Unmarked steps are rerun."""

    def __init__(self, spark: SparkSession, journal_dir: str) -> None:
        self._spark = spark
        self._folder = journal_dir
        self._files = FileSystem(spark, journal_dir)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table and return its rows, reusing an earlier attempt's output if any."""
        table = Table(self._spark, f"{self._folder}/{name}", dict(df.dtypes))
        return table.read() if table.exists() else table.replace(df)

    def once(self, name: str, step: Callable[[], None]) -> None:
        """Run an idempotent step unless an earlier attempt completed it."""
        marker_path = f"{self._folder}/{name}.done"
        if not self._files.exists(marker_path):
            step()
            self._files.commit(marker_path)
