"""Running the jobs as Structured Streaming queries.

Streams read the topic (Kafka, or an archive folder of Parquet files) and
keep their progress in a checkpoint under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``). A stopped job restarts from its checkpoint
under the same name: offsets and state are restored, so input is neither lost
nor counted twice, and the checkpoint is never wiped on start.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardstream.plans.offsets import broadcast_if_small
from cardstream.schemas import ENVELOPE
from cardstream.sources.feed import from_kafka


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and streamed tables.

    ``spark.checkpoint.dir`` of the session, else the SparkContext's
    checkpoint folder, else a folder in the SQL warehouse. The warehouse's
    default is on the driver's machine, which only a local session can use.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    return root


# Version of the streaming plans' state layout. A checkpoint can only be
# resumed by the plan that wrote it, so a change to a stateful plan bumps this
# and starts its checkpoints afresh.
PLAN_VERSION = 3


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` reading the path ``source``: reruns resume there.

    A stream reads a file once. So a source that is a single file gets a new folder
    when the file was written anew, and is then read from its start.
    """
    if not isinstance(source, str):
        raise ValueError("name the folder of a job that reads a stream")
    version = _file_version(spark, source)
    tag = hashlib.sha1(f"{PLAN_VERSION}:{source}:{version}".encode("utf-8")).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "cardstream", job, tag)


def _file_version(spark: SparkSession, path: str) -> str:
    """Length and time of a single file; empty for a folder, to which files are added."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    status = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
    return "" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic archive as a stream of envelope rows (explicit schema).

    ``path`` is a folder of Parquet files, or a single file (then its folder is
    watched for that file name only).
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def _in_slices(feed: DataFrame, slices: int) -> DataFrame:
    """``feed`` with the number of each message's slice of its partition's offsets.

    The bounds, a row per partition, are sent to every task. So reading one slice doesn't shuffle all messages.
    """
    ends = feed.groupBy("msg_partition").agg(F.min("msg_offset").alias("first"), (F.max("msg_offset") + 1).alias("end")).persist()
    share = (F.col("msg_offset") - F.col("first")) / (F.col("end") - F.col("first"))
    return feed.join(broadcast_if_small(ends), "msg_partition").withColumn("slice", F.floor(share * slices))


def _write_slices(spark: SparkSession, path: str, folder: str, slices: int, files: int | None = None) -> Iterator[None]:
    """Writes the slices of a stored archive to ``folder`` and yields after each; those of an earlier call stay.

    Without a number of ``files`` a slice keeps the archive's order and isn't shuffled.
    """
    feed = spark.read.schema(ENVELOPE).parquet(path)
    rows = _in_slices(feed, slices)
    for i in range(slices):
        if not _exists(spark, f"{folder}/slice-{i:03}/_SUCCESS"):
            part = rows.where(F.col("slice") == i).select(*[f.name for f in ENVELOPE.fields])
            (part.repartition(files) if files else part).write.mode("overwrite").parquet(f"{folder}/slice-{i:03}")
        yield


def replay_in_arrival_order(spark: SparkSession, path: str, folder: str, slices: int = 12, files: int | None = None) -> DataFrame:
    """A stored archive as a stream that reads it in as many batches as ``slices``.

    Every partition's offsets are cut into slices of equal length, so that a batch holds
    what arrived together and late rows arrive after the watermark has moved on, as they
    did in the topic. The slices are written to ``folder`` one after the other, since a
    stream reads the oldest file first; those of an earlier call stay. A slice has
    ``files`` files, by default as many as the session has cores.
    """
    files = files or spark.sparkContext.defaultParallelism
    for _ in _write_slices(spark, path, folder, slices, files):
        pass
    return spark.readStream.schema(ENVELOPE).option("maxFilesPerTrigger", files).parquet(f"{folder}/slice-*")


def growing_archive(spark: SparkSession, path: str, folder: str, slices: int) -> Iterator[DataFrame]:
    """A stored archive that arrives slice by slice, as :func:`replay_in_arrival_order` cuts it.

    Yields a stream of all that has arrived, once for each slice. A run that resumes there reads what is new.
    """
    for _ in _write_slices(spark, path, folder, slices):
        yield spark.readStream.schema(ENVELOPE).parquet(f"{folder}/slice-*")


def stream_source(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """``source`` as a stream of envelope rows: a path, or a stream such as :func:`kafka_stream`'s."""
    return source if isinstance(source, DataFrame) else feed_stream(spark, source, max_files_per_trigger)


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """The topic read from Kafka from its earliest offsets, as envelope rows.

    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return from_kafka(reader.load())


def trigger(writer, available_now: bool, processing_time: str | None):
    """Start the query: up to the end of what is there, or for good, a batch every ``processing_time``."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.trigger(processingTime=processing_time or "30 seconds").start()
