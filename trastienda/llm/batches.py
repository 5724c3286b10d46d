"""Arrow helpers for processing columns with NumPy in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager
from functools import wraps
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from trastienda.llm.ragged import mark_run_starts
from trastienda.workspace import materialize, session_setting

# Processing a text takes about 30 times its size in memory.
_TARGET_SLICE_LENGTH = 1 << 18
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]
Job = Callable[..., DataFrame]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def to_lower_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the texts as UTF-8 bytes with all Unicode letters lowercased, not only A-Z."""
    return to_utf8_bytes(pc.utf8_lower(texts))


def list_of_structs(offsets: np.ndarray, **fields: Any) -> pa.ListArray:
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def split_into_slices(column: pa.Array) -> list[slice]:
    """Split strings or lists into slices of similar total length. Structs use their first field."""
    if pa.types.is_struct(column.type):
        column = column.field(0)
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_func(column).fill_null(0).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(
        mark_run_starts(end_offsets // _TARGET_SLICE_LENGTH)
    ).tolist()
    return [slice(*bounds) for bounds in pairwise([*slice_starts, len(column)])]


def make_arrow_udf(
    return_type: str, func_factory: Callable[[], Callable[[pa.Array], Any]]
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over a single column supported by :func:`split_into_slices`.

    Each task calls ``func_factory`` once and applies the returned function to every slice.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for column in batches:
            func = func or func_factory()
            for row_slice in split_into_slices(column):
                yield pa.array(func(column[row_slice]), arrow_type)

    return F.arrow_udf(compute, return_type)


def map_text_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as record batches sliced by ``text`` length."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in split_into_slices(batch["text"])
        )
        for columns in func(sliced_batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(compute, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must keep group sizes bounded."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return groups.applyInArrow(
        lambda table: pa.table(func(table), schema=arrow_schema), schema
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size within a ``with`` block, unless the session already sets a limit.

    With whole documents, Spark's default batch size uses hundreds of megabytes of off-heap memory
    per executor. The limit is read at execution time, so it applies to actions run in the block.
    """
    return session_setting(
        spark, _MAX_BATCH_BYTES_KEY, spark.conf.get(_MAX_BATCH_BYTES_KEY, "1m")
    )


def with_arrow_batch_limit(*, ends_in_python: bool) -> Callable[[Job], Job]:
    """Decorate a job to run its Python stages under :func:`limit_arrow_batch_size`.

    The job must take the session as its first argument. If its result has an unevaluated Python
    stage (``ends_in_python``) and the session has no limit of its own, the result is materialized.
    """

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
            must_materialize = (
                ends_in_python and spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None
            )
            with limit_arrow_batch_size(spark):
                result = job(spark, *args, **kwargs)
                return materialize(result) if must_materialize else result

        return wrapper

    return decorator
