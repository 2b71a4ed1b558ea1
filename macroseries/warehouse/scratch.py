"""Working folders inside the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from macroseries.warehouse.filesystem import FileSystem


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. It is not cleaned up after the call, so results stay readable."""
    return f"{_get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_working_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary directory for one job's intermediate tables and delete it on exit."""
    shared_dir = _get_shared_dir(spark)
    return FileSystem(spark, shared_dir).temporary_folder(shared_dir)


def write_through(rows: DataFrame, inside: str | None = None) -> DataFrame:
    """Materialize ``rows`` in a new scratch directory, under ``inside`` if given, and read them back.

    Downstream steps can then reuse the result without recomputing it, even after an executor loss.
    """
    spark = rows.sparkSession
    output_dir = f"{inside or _get_shared_dir(spark)}/step-{uuid.uuid4().hex}"
    rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="macroseries-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
