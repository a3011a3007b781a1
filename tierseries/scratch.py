"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tierseries.filesystem import Location, escape_glob
from tierseries.session import is_single_machine

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_APP_SCRATCH_DIRS: dict[tuple[str, str], str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tierseries-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path whose contents are retained until the application exits."""
    return f"{_get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage and preserving its partitions."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that Spark has accurate size statistics."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def _get_app_scratch_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark).rstrip("/")
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    if cache_key not in _APP_SCRATCH_DIRS:
        scratch_dir = f"{shared_dir}/tierseries-{uuid.uuid4().hex}"
        Location(spark, scratch_dir).create_temporary_folder()
        _APP_SCRATCH_DIRS[cache_key] = scratch_dir
    return _APP_SCRATCH_DIRS[cache_key]
