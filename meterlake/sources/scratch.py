"""Intermediate results written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.files import TemporaryFolder

_run_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach: `spark.checkpoint.dir`, which a cluster must name."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, parent)
    if run_key not in _run_folders:
        _run_folders[run_key] = TemporaryFolder(spark, parent)
    return _scope.get() or _run_folders[run_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path on shared storage, retained until the run ends."""
    return f"{_get_current_folder(spark).path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written in this context on exit. Intended for long-running jobs."""
    folder = TemporaryFolder(spark, _get_current_folder(spark).path)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    Like `checkpoint()`, this truncates the lineage. The Parquet copy is also columnar and has
    accurate size statistics, so later joins are planned from its actual size instead of an
    estimate that grows with every iteration.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "step"))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the named aggregates computed over all rows."""
    return _collect_metrics(materialize(rows), metrics)


def _collect_metrics(
    df: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    # Avoid `observe`: in Spark 4.1, a session that has used it can't apply MLlib classifiers.
    (metrics_row,) = df.agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    ).collect()
    return df, metrics_row.asDict()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_with(rows, size=F.count("*"))
    return materialized_df, metrics["size"]


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration, retaining only the latest checkpoint."""

    def __init__(self):
        self._folder: TemporaryFolder | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows`, then delete the previous checkpoint.

        `rows` may derive from the previous checkpoint, but that one cannot be read afterwards.
        """
        spark = rows.sparkSession
        previous, self._folder = self._folder, TemporaryFolder(
            spark, _get_current_folder(spark).path
        )
        materialized_df = _write_and_reload(rows, f"{self._folder.path}/step")
        if previous:
            previous.remove()
        return materialized_df

    def materialize_with(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint a DataFrame and return it with the named aggregates computed over all rows."""
        return _collect_metrics(self.materialize(rows), metrics)
