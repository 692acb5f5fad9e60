"""Helpers for running NumPy inside Spark tasks with bounded memory."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.scratch import application_dir
from tallyhouse.sources.storage import write_file

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
_SLICE_CELLS = 1 << 15

_prepared_applications = weakref.WeakSet()
_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, and cap the Arrow batch size if it is not already set."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    with _lock:
        if spark.sparkContext in _prepared_applications:
            return
        path = f"{application_dir(spark)}/tallyhouse-sources.zip"
        write_file(spark, path, _zip_sources())
        spark.sparkContext.addPyFile(path)
        _prepared_applications.add(spark.sparkContext)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("tallyhouse", files("tallyhouse"))]
        for name, entry in pending:
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Slice a batch into chunks of about `CHUNK_BYTES` to keep derived arrays small. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 64
    return run_slices(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk of strings or binary values (see `chunk_slices`)."""
    prepare_workers(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by ``len(keys)``."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def run_slices(keys: np.ndarray) -> Iterator[slice]:
    bounds = run_bounds(keys).tolist()
    return map(slice, bounds, bounds[1:])


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its run of equal keys."""
    bounds = run_bounds(keys)
    return np.arange(len(keys)) - np.repeat(bounds[:-1], np.diff(bounds))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by a numeric ``key`` so that no group spans two batches.

    With many small groups this is far cheaper than a grouped map, which makes one call per group.
    """
    buffered = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or buffered and buffered[-1][key][0].as_py() != keys[-1]:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def sum_over_tasks(
    df: DataFrame,
    shape: tuple[int, ...],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Accumulate one integer array of the given ``shape`` per task using ``add_batch``, and return their sum.

    Partial sums are merged slice by slice on the executors, so the driver collects one array regardless of task count.
    """
    prepare_workers(df.sparkSession)
    schema = "start long, cells array<long>"

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            add_batch(counts, batch)
        for start in range(0, counts.size, _SLICE_CELLS):
            cells = counts.ravel()[start : start + _SLICE_CELLS]
            if cells.any():
                yield pa.record_batch(
                    {"start": [start], "cells": to_list_array(cells[None])}
                )

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, cells in zip(batch["start"].to_pylist(), batch["cells"]):
                sums[start] = sums.get(start, 0) + cells.values.to_numpy()
        for start, cells in sums.items():
            yield pa.record_batch(
                {"start": [start], "cells": to_list_array(cells[None])}
            )

    slice_sums = (
        df.mapInArrow(accumulate, schema)
        .repartition("start")
        .mapInArrow(combine, schema)
        .toArrow()
    )
    total = np.zeros(shape, np.int64)
    for start, cells in zip(slice_sums["start"].to_pylist(), slice_sums["cells"]):
        total.ravel()[start : start + _SLICE_CELLS] = cells.values.to_numpy()
    return total


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding or truncating each row to ``width``."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), max(width, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
