"""Shared checkpoint and scratch storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import uuid
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CHECKPOINT_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so that Spark plans with the actual data size.

    A checkpoint inherits the planner's size estimate. An iterative self-join would square that estimate
    on every iteration, until the arithmetic alone stalls query planning.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _CHECKPOINT_FOLDERS[materialized_df] = path
    return materialized_df


def next_step(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize `next_df`, then delete the files of `previous_df` if it came directly from `materialize_as_table`."""
    materialized_df = materialize_as_table(next_df)
    spark = next_df.sparkSession
    if previous_path := _CHECKPOINT_FOLDERS.pop(previous_df, None):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(previous_path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
    return materialized_df


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, for jobs that have no output directory."""
    return f"{_get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
        .limit(0)
    )


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Apply and return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if (
            not current_dir
            or posixpath.normpath(urlsplit(configured_dir).path or "/")
            not in current_dir
        ):
            context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="shelfwork-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()
