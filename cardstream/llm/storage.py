"""Intermediate results in the folder that the driver and all executors share."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``.

    Without that setting a local session gets a temporary folder; on a cluster
    a machine's own folder would lose rows, so that is an error.
    """
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = "file://" + tempfile.mkdtemp(prefix="cardstream-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return f"{base}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str = "rows") -> DataFrame:
    """``df`` computed once, as a Parquet table in the shared folder: later jobs
    read the table, and a lost executor doesn't bring the lineage back."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _file_system(path: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a path as Spark writes it, and the path there."""
    return FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def put_file(path: str, data: bytes) -> None:
    """Writes a whole file of the shared folder from a task; a repeated task replaces it with the same."""
    files, at = _file_system(path)
    files.create_dir(os.path.dirname(at), recursive=True)
    part = f"{at}.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(data)
    files.move(part, at)


def mapped_file(path: str) -> np.ndarray:
    """Bytes of a file of the shared folder, memory-mapped.

    A store that the machine can't map is read through a local copy, which the
    system drops when the mapping ends.
    """
    files, at = _file_system(path)
    if isinstance(files, LocalFileSystem):
        return np.memmap(at, np.uint8, "r") if os.path.getsize(at) else np.zeros(0, np.uint8)
    with tempfile.TemporaryFile() as copy, files.open_input_stream(at) as stored:
        shutil.copyfileobj(stored, copy)
        return np.memmap(copy, np.uint8, "r") if copy.tell() else np.zeros(0, np.uint8)
