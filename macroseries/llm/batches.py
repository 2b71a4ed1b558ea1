"""Running NumPy code over Arrow batches inside tasks."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_SLICE_BYTES = 2**21

# Task code travels with its tasks, so executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_texts(function: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply an array function to the ``text`` column, in slices of bounded size."""

    @arrow_udf(result_type)
    def over_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(part) for part in iter_text_slices(texts)])

    return over_texts("text")


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts, nulls as empty, in slices of about 2 MB, so that working arrays stay small.

    A text is never cut; a longer one ends its slice.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    _, firsts = np.unique((np.cumsum(sizes) - sizes) // _SLICE_BYTES, return_index=True)
    for first, length in zip(firsts, np.diff(firsts, append=len(sizes)), strict=True):
        yield texts.slice(first, length).fill_null("")


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8."""
    return texts.cast(pa.large_binary()).to_pylist()


def to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows, the shorter ones ending in zeros."""
    matrix = np.zeros((len(vectors), width), np.int64)
    is_given = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[is_given] = pc.list_flatten(vectors).to_numpy()
    return matrix
