"""Apply vectorized functions to a DataFrame's Arrow batches in slices of bounded size.

Rows are never split, so task memory scales with the slice size or the longest single text.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rinkstats.llm.arrays import sizes_to_offsets, find_run_offsets

# Small enough that an 8-byte hash for every byte of text fits in the CPU cache.
SLICE_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 32

Batches = Iterable[pa.RecordBatch]


def slices(
    batches: Batches, col_name: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about ``size`` bytes (or list elements) of ``col_name`` each."""
    for batch in batches:
        values = batch[col_name]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_sizes = length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
        for start, end in pairwise(
            find_run_offsets(sizes_to_offsets(row_sizes)[:-1] // size)
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Batches, *key_cols: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key_cols`` so no group is split, yielding (batch, group offsets)."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        offsets = find_run_offsets(*columns(batch, *key_cols))
        if len(offsets) > 2:
            complete_groups = pa.concat_batches(
                [*buffered, batch.slice(0, offsets[-2])]
            )
            yield complete_groups, find_run_offsets(
                *columns(complete_groups, *key_cols)
            )
            buffered = [batch.slice(offsets[-2])]
        elif buffered and not buffered[0].select(key_cols)[:1].equals(
            batch.select(key_cols)[:1]
        ):
            yield pa.concat_batches(buffered), np.array([0, sum(map(len, buffered))])
            buffered = [batch]
        else:
            buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered), np.array([0, sum(map(len, buffered))])


def columns(batch: pa.RecordBatch | pa.Table, *col_names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in col_names]


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute_fn: Callable[..., Sequence],
    output_ddl: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, replacing existing columns with the same names.

    ``compute_fn`` takes one Arrow array per column in ``input_cols`` and returns the values of
    each output column. Batches are sliced based on the size of the first input column.
    """
    added_schema = StructType.fromDDL(output_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    col_names = [name.lower() for name in df.columns]
    input_aliases = [str(col_names.index(name)) for name in input_cols]
    passthrough_indices = [
        i for i, name in enumerate(col_names) if name not in added_schema.names
    ]
    schema = StructType(
        [df.schema[i] for i in passthrough_indices] + added_schema.fields
    )

    def append_columns(batches: Batches) -> Batches:
        for batch in slices(batches, input_aliases[0], slice_size):
            results = zip(
                compute_fn(*[batch[name] for name in input_aliases]),
                arrow_types,
                strict=True,
            )
            arrays = [pa.array(values, arrow_type) for values, arrow_type in results]
            yield pa.record_batch(
                [*batch.select(passthrough_indices).columns, *arrays],
                names=schema.names,
            )

    return df.toDF(*map(str, range(len(col_names)))).mapInArrow(append_columns, schema)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class definition."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(value)))


class _PickledByValue(bytes):
    def __reduce__(self):
        return pickle.loads, (bytes(self),)
