"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

from rosterlint.sources.filesystem import resolve_hadoop_path

_checkpoint_folder_lock = Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    context = spark.sparkContext
    with _checkpoint_folder_lock:
        if folder := context.getCheckpointDir():
            return folder
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="rosterlint-")
        )
        return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_create_run_folder(spark)}/{prefix}-{uuid4().hex}"


@cache
def _create_run_folder(spark: SparkSession) -> str:
    """Create a uniquely named folder for this run. Only this folder is deleted on exit."""
    folder = f"{get_checkpoint_folder(spark)}/rosterlint-{uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder
