"""Helpers for processing Arrow columns as flat NumPy buffers, in slices of bounded size."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element offsets."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def isin_bytes(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``target_bytes``."""
    lookup_table = bytearray(256)
    for value in target_bytes:
        lookup_table[value] = True
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Iterate over row slices of about ``SLICE_BYTES`` each. Larger values are never split."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
    start_rows = np.flatnonzero(np.diff(offsets // SLICE_BYTES, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*start_rows.tolist(), len(values)]))


def map_values(
    func: Callable[[pa.Array], pa.Array], values: Column, result_type: str
) -> Column:
    """Apply ``func`` to a string or binary column, slice by slice. Other columns stay in the JVM.

    Spark keeps several off-heap copies of each batch and sends 64 MB batches by default. Unless
    ``BATCH_SETTING`` is already set in the session, it is lowered to ``SLICE_BYTES``.
    """
    conf = SparkSession.active().conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, str(SLICE_BYTES)))
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield func(batch[row_slice]).cast(arrow_type)
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so a filter on its result does not make Spark evaluate it twice.
    return F.arrow_udf(map_slices, result_type).asNondeterministic()(values)


class _PickleByValue:
    """Wrapper that unpickles as its value, using cloudpickle to include class definitions."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, even to executors without this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
