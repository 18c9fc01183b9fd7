"""Intermediate tables, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.storage.paths import SharedPath, TemporaryFolder

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(str(TemporaryFolder(spark, tempfile.gettempdir())))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> SharedPath:
    """A new folder under `spark.checkpoint.dir`, kept until the scope or the application ends."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write `df` to a scratch table and read it back with `spark` or its own session.

    This truncates the lineage. Unlike a cache, the table survives executor loss, and the optimizer
    knows its actual size.
    """
    spark = spark or df.sparkSession
    return _write_and_reload(df, create_scratch_folder(spark))


def staged(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its other scratch tables."""

    @wraps(build)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession)
        with scratch_scope():
            return _write_and_reload(build(df, *args, **kwargs), folder)

    return wrapper


def _write_and_reload(df: DataFrame, folder: SharedPath) -> DataFrame:
    location = str(folder / "rows")
    df.write.parquet(location)
    return folder.spark.read.schema(df.schema).parquet(location)
