"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from harborspark.sources.files import NO_SUCCESS_FILE_OPTIONS, Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    It may be left unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="harborspark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{_unique_name(purpose)}"


class ScratchSpace(AbstractContextManager):
    """Temporary storage for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._shared = Folder(spark, get_checkpoint_dir(spark))
        self._name = _unique_name("scratch")

    def new_location(self) -> str:
        """Return a unique path for a new intermediate result."""
        return self._shared / f"{self._name}/{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet for truncated lineage, a known size and column pruning."""
        path = self.new_location()
        rows.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def close(self) -> None:
        """Delete all intermediate results in this scratch space."""
        self._shared.discard(self._name)

    def __exit__(self, *_) -> None:
        self.close()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, leaving the files in place so that the result can be read later."""
    return ScratchSpace(rows.sparkSession).keep(rows)


def _unique_name(purpose: str) -> str:
    return f"harborspark-{purpose}-{uuid.uuid4().hex}"
