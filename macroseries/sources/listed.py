"""Read files from an explicit list of paths, regardless of their names.

Spark's file sources treat paths as globs, ignore names that start with ``_`` or ``.``, skip empty
files and need all paths on the driver. Here the list stays a DataFrame, and each task opens the
paths in its partition through Arrow's file systems: a shared mount, HDFS or an object store.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from macroseries.operators.frames import conform_to_schema
from macroseries.schemas import DOWNLOAD_LIST_SCHEMA, to_ddl
from macroseries.warehouse.filesystem import FileSystem

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Captures scheme, authority and path. As in Spark's own paths, nothing is percent-encoded.
_URI_PATTERN = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?)?(/.*)", re.DOTALL
)

# Tasks are I/O-bound, so smaller tasks reduce the impact of stragglers.
_TASKS_PER_CORE = 2


def build_download_list(
    spark: SparkSession, sheets: Iterable[tuple[str, int | None]]
) -> DataFrame:
    """Build a DataFrame of paths and area IDs, numbered in input order.

    Paths are resolved the same way as in Spark, so they may be relative.
    """
    rows = [
        (position, FileSystem(spark, path).qualified(path), area_id)
        for position, (path, area_id) in enumerate(sheets, start=1)
    ]
    return spark.createDataFrame(rows, to_ddl(DOWNLOAD_LIST_SCHEMA))


def read_listed_files(download_list: DataFrame) -> DataFrame:
    """Add ``body``: the text of the file at each absolute ``path``, or null if it is missing.

    Null paths, relative paths and directories count as missing. Invalid UTF-8 bytes are replaced
    with U+FFFD. Each task holds one file in memory at a time.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(fs.FileSystem.from_uri)

        def read_file(uri: str | None) -> bytes | None:
            if not (parts := _URI_PATTERN.fullmatch(uri or "")):
                return None
            scheme = parts[1] or "file"
            authority = parts[2] or ""
            path = parts[3]
            filesystem, root = get_filesystem(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
            )
            file_info = filesystem.get_file_info(root.rstrip("/") + path)
            if not file_info.is_file:
                return None
            with filesystem.open_input_stream(
                file_info.path, compression=None
            ) as stream:
                return stream.readall()

        for batch in batches:
            for row_index, uri in enumerate(batch["path"].to_pylist()):
                content = pa.array([read_file(uri)], pa.binary())
                yield batch.slice(row_index, 1).append_column("content", content)

    num_partitions = (
        download_list.sparkSession.sparkContext.defaultParallelism * _TASKS_PER_CORE
    )
    return (
        conform_to_schema(download_list, DOWNLOAD_LIST_SCHEMA)
        .repartition(num_partitions, "position")
        .mapInArrow(
            read_partition, to_ddl({**DOWNLOAD_LIST_SCHEMA, "content": "binary"})
        )
        .selectExpr(*DOWNLOAD_LIST_SCHEMA, "make_valid_utf8(string(content)) AS body")
    )
