"""Spark helpers shared by the operators: input column handling and Arrow functions."""

from __future__ import annotations

import contextvars
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretally.llm.arrays import lengths_to_offsets, split_by_weight
from caretally.llm.workers import releasing_memory
from caretally.sources import folders, scratch

# Tasks process about this much text at a time so that their arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20
SPARSE_VECTOR_SCHEMA = "slot long, amount long"

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet = WeakSet()


def _build_library_archive() -> bytes:
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Ship this library to the executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    if spark.sparkContext not in _prepared_contexts and Path(__file__).is_file():
        # Executors that join later need the archive too, so it must outlive any scratch scope.
        path = f"{contextvars.Context().run(scratch.new_folder, spark, 'code')}/caretally-code.zip"
        file_system, location = folders.resolve(spark, path)
        stream = file_system.create(location)
        stream.write(_build_library_archive())
        stream.close()
        spark.sparkContext.addPyFile(folders.qualify_path(spark, path))
        _prepared_contexts.add(spark.sparkContext)
    return spark


def to_valid_utf8(column: str) -> Column:
    """Cast a column to valid UTF-8. Nulls become empty strings and invalid bytes become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def get_row_sizes(column: pa.Array) -> np.ndarray:
    """Return the number of bytes or list elements in each row."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about ``target_size`` bytes or elements in ``column``."""
    for batch in batches:
        for start, stop in split_by_weight(get_row_sizes(batch[column]), target_size):
            yield batch[start:stop]


def rebatch_by_weight(
    batches: Iterable[pa.RecordBatch], weight_col: str, target_weight: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables of about ``target_weight``, regardless of input batch boundaries."""
    buffer, current_bucket, total_weight = [], 0, 0
    for batch in batches:
        offsets = total_weight + lengths_to_offsets(batch[weight_col].to_numpy())
        buckets = offsets[:-1] // target_weight
        total_weight = offsets[-1]
        for bucket, start, count in zip(
            *np.unique(buckets, return_index=True, return_counts=True)
        ):
            if bucket != current_bucket:
                yield pa.Table.from_batches(buffer)
                buffer, current_bucket = [], bucket
            buffer.append(batch.slice(start, count))
    if buffer:
        yield pa.Table.from_batches(buffer)


def sum_sparse_vectors(df: DataFrame, length: int) -> np.ndarray:
    """Sum all tasks' (``slot``, ``amount``) rows from :func:`to_sparse_rows` into a dense vector."""
    slots, sums = df.groupBy("slot").sum("amount").toArrow().columns
    vector = np.zeros(length, np.int64)
    vector[slots.to_numpy()] = sums.to_numpy()
    return vector


def to_sparse_rows(vector: np.ndarray) -> pa.RecordBatch:
    """Return the non-zero entries of a task's integer vector as ``SPARSE_VECTOR_SCHEMA`` rows."""
    return pa.record_batch(
        {"slot": np.flatnonzero(vector), "amount": vector[vector != 0]}
    )


def hash_to_uniform(hash_value: Column) -> Column:
    """Map a hash to a uniformly distributed value in [0, 1)."""
    return F.pmod(hash_value, F.lit(1 << 52)) / (1 << 52)


def arrow_function(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_size: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create a UDF that applies ``func`` to slices of an Arrow array.

    The UDF is marked nondeterministic so that the optimizer does not duplicate its evaluation.
    """

    def apply(column: pa.Array) -> pa.Array:
        bounds = list(split_by_weight(get_row_sizes(column), target_size)) or [(0, 0)]
        with releasing_memory():
            return pa.concat_arrays(
                [func(column[start:stop]) for start, stop in bounds]
            )

    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow``, releasing worker memory before and after each task."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with releasing_memory():
            yield from func(batches)

    return df.mapInArrow(apply, schema)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column of the same name."""
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)
