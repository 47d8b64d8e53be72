"""Helpers for vectorized text processing on executors, in batches of bounded byte size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from meterlake.llm.columns import columns_except, sanitize_text
from meterlake.sources import files
from meterlake.sources.scratch import scratch_path

SLICE_BYTES = 4 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchResults = dict[str, pa.Array | np.ndarray | list]

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was loaded from a `--py-files` archive."""
    package = Path(__file__).resolve().parents[1]
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = scratch_path(spark, package.name) + ".zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_app_ids.add(app_id)


def ship_file(spark: SparkSession, label: str, content: bytes) -> str:
    """Ship a file to all current and future executors and return its name for `SparkFiles.get`."""
    path = scratch_path(spark, label)
    files.write_bytes(spark, path, content)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def _configure_session(spark: SparkSession) -> None:
    """Ship the package and default the Arrow batch size limit to `SLICE_BYTES` if it is unset."""
    ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, SLICE_BYTES)


def with_batch_columns(
    rows: DataFrame,
    source: Column,
    batch_fn: Callable[[pa.Array], BatchResults],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` to `rows` by applying `batch_fn` to slices of `source`.

    Only the source column is serialized to the Python workers, and there is no shuffle.
    """
    _configure_session(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in slice_batches(batches):
            results = batch_fn(values)
            arrays = [pa.array(results[field.name], field.type) for field in fields]
            yield pa.StructArray.from_arrays(arrays, fields=fields)

    # The generator blocks predicate pushdown, so filtering on a result never re-evaluates the UDF.
    return rows.select(
        *columns_except(rows, result_type.names),
        F.inline(F.array(compute_columns(source)))
    )


def aggregate_partitions(
    rows: DataFrame,
    text_column: str,
    aggregate_fn: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `aggregate_fn` to each partition's texts, passed as an iterator of slices."""
    _configure_session(rows.sparkSession)
    texts = rows.select(sanitize_text(text_column).alias("text"))
    return texts.mapInArrow(
        lambda batches: aggregate_fn(slice_batches(b["text"] for b in batches)), schema
    )


def slice_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split string or list arrays into slices of about `SLICE_BYTES`, keeping each value intact."""
    for values in batches:
        if not len(values):
            continue
        if pa.types.is_list(values.type):
            sizes = 4 * list_lengths(values)
        else:
            sizes = pc.binary_length(values).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)) + 1
        ).tolist()
        for start, end in zip([0, *boundaries], [*boundaries, len(values)]):
            yield values[start:end]
    # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the number of items in each list."""
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of integers or booleans. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def to_list_array(items: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Group a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(lengths_to_offsets(lengths).astype(np.int32), items)


def take_and_concat(
    lists: pa.ListArray, indices: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists selected by each segment of `indices`."""
    selected = lists.take(indices)
    return to_list_array(
        selected.flatten(), segment_sums(list_lengths(selected), lengths)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_nonempty), segment_sums(is_nonempty, list_lengths(parts))
