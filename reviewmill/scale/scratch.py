"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached blocks they outlive a lost
executor, and unlike RDD checkpoints they allow column pruning and tell the optimizer their size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reviewmill.scale.folders import Folder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class ScratchDir(Folder):
    """A unique temporary directory that is deleted when its ``with`` block, scope or application ends."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{_get_shared_root(spark)}/reviewmill-{uuid.uuid4().hex}"
        )
        self.claim()
        self.create()
        self._files.deleteOnExit(self._location)
        self._latest_step: str | None = None
        if scope := _scope.get():
            scope.push(self)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove_own()
        self._files.cancelDeleteOnExit(self._location)

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        """Write ``rows`` to Parquet and read them back to truncate lineage. ``options`` are passed to the writer."""
        return self._written(rows, uuid.uuid4().hex, **options)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next iteration of a loop and delete the previous checkpoint."""
        checkpoint_name = uuid.uuid4().hex
        checkpoint_df = self._written(rows, checkpoint_name)
        if self._latest_step:
            self.remove_own(self._latest_step)
        self._latest_step = checkpoint_name
        return checkpoint_df

    def _written(self, rows: DataFrame, name: str, **options: str) -> DataFrame:
        path = f"{self.path}/{name}"
        rows.write.options(**options).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage. The result is readable until the ``scratch_scope`` or application ends."""
    return ScratchDir(rows.sparkSession).keep(rows)


def materialize_if_nonempty(rows: DataFrame) -> DataFrame | None:
    """Materialize a small DataFrame that is expensive to compute. If it is empty, return None without writing."""
    rows.persist()
    try:
        return None if rows.isEmpty() else materialize(rows)
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch directories created in the block on exit. Consume their DataFrames inside the block.

    Long-running applications should wrap each request or stage in its own scope.
    """
    with ExitStack() as stack:
        token = _scope.set(stack)
        try:
            yield
        finally:
            _scope.reset(token)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise ValueError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )
