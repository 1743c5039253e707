"""Session-level helpers: where jobs keep checkpoints and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, materialised intermediate tables and sink folders of
    jobs that are not given explicit locations live below it, so that a lost
    executor or a restarted driver finds them again. Only a local-mode session
    without the setting gets a private folder of its own; on a cluster the
    setting is required.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep its work in a private folder.
        root = tempfile.mkdtemp(prefix="adpulse-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for checkpoints and job output"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the checkpoint root, and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to the folder has ended well."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


#: The tables written in each open block of :func:`intermediate_tables`, innermost last.
_written: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())


def _write_once(df: DataFrame, job: str, block: list[str] | None) -> DataFrame:
    path = new_run_dir(df.sparkSession, job)
    if block is not None:
        block.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, job: str) -> DataFrame:
    """Write a frame once below the checkpoint root and return it read back.

    Later steps then start from the written files: the lineage is cut, nothing
    upstream runs twice, and a lost executor costs only its own tasks. The files
    stay until the block of :func:`intermediate_tables` around the call ends, if there is one.
    """
    blocks = _written.get()
    return _write_once(df, job, blocks[-1] if blocks else None)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete what :func:`materialise` writes within the block when the block ends, also after an error.

    Frames that read those tables can't be used afterwards. The block's value
    works like ``materialise``, but its tables outlive the block: they belong to
    the block around it, or to the caller if there is none.
    """
    outer, mine = _written.get(), []
    token = _written.set((*outer, mine))
    try:
        yield lambda df, job: _write_once(df, job, outer[-1] if outer else None)
    finally:
        _written.reset(token)
        for folder in mine:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
