"""Structured Streaming jobs: live verdict counts, classification of new files and of uploads.

All three write through ``foreachBatch`` into folders where each micro-batch
is committed atomically under its stream id and epoch id
(``batch=<stream>-<epoch>``). A micro-batch replayed after a failure carries
the same ids and is skipped, so with the checkpoint every input row lands
exactly once; a stream started from a new checkpoint gets a new id. ``available_now=True`` runs
the stream over what is present and stops, which is how a scheduled job or a
test drives it; otherwise the trigger is a fixed interval.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from screenlens.functions.labels import POSITIVE_CLASS, path_verdict, top_class_verdict
from screenlens.functions.paths import rebase
from screenlens.models.ranking import POOLED_LINEAR, rank_images
from screenlens.operators.images import decode_image_column
from screenlens.operators.uploads import decode_uploads
from screenlens.operators.verdicts import conform_verdicts, verdict_counts
from screenlens.session import register_codecs
from screenlens.sources.files import CLASSIFY_GLOB, FILES_PER_TASK, as_uri, at_glob_depth, binary_file_reader
from screenlens.sources.results import VERDICT_SCHEMA, append_batch, has_batches, read_results

UPLOAD_SCHEMA = "filename string, contents string, last_modified double"
#: Fixed schema of the binary-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _start(writer, available_now: bool, interval: str) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The stream's id, kept in its checkpoint: stable across restarts, new for a new checkpoint."""
    import json

    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}/metadata")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        first = reader.readLine()
    finally:
        stream.close()
    return json.loads(first)["id"]


def _epoch_batch(spark: SparkSession, checkpoint: str, epoch_id: int) -> str:
    # Batches are named by stream and epoch: a replayed epoch of the same
    # stream is skipped, and a stream started from a new checkpoint never
    # collides with the epochs of an earlier one.
    return f"{_stream_id(spark, checkpoint)}-{epoch_id}"


def _commit_epochs(folder: str, checkpoint: str):
    def commit(batch: DataFrame, epoch_id: int) -> None:
        append_batch(batch, folder, _epoch_batch(batch.sparkSession, checkpoint, epoch_id))

    return commit


def _commit_counts(folder: str, checkpoint: str, keep_epochs: int):
    """Commit each epoch's complete counts; drop epochs this query committed that fell out of the window."""
    committed: list[str] = []

    def commit(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        name = _epoch_batch(spark, checkpoint, epoch_id)
        if append_batch(batch.withColumn("committed_at", F.current_timestamp()), folder, name):
            committed.append(name)
        while len(committed) > keep_epochs:
            old = committed.pop(0)
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/batch={old}")
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    return commit


def stream_verdict_counts(
    spark: SparkSession,
    result_folder: str,
    counts_folder: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 second",
    keep_epochs: int = 100,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``(crystals, junk)`` over a result folder current as batches are appended to it.

    The running counts are the streaming state (one row, so no watermark is
    needed); every trigger with new rows emits the complete result, committed
    to ``counts_folder`` under its epoch id. Only the last ``keep_epochs``
    epochs written by this query are kept, so a one-second trigger does not
    pile up small folders.
    """
    reader = spark.readStream.schema(VERDICT_SCHEMA).option("basePath", result_folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    counts = verdict_counts(reader.parquet(result_folder))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_commit_counts(counts_folder, checkpoint, max(1, int(keep_epochs))))
    )
    return _start(writer, available_now, interval)


def latest_counts(spark: SparkSession, counts_folder: str) -> DataFrame:
    """The counts of the most recently committed epoch; ``(0, 0)`` before any epoch."""
    if not has_batches(spark, counts_folder):
        return spark.createDataFrame([(0, 0)], "crystals bigint, junk bigint")
    df = read_results(spark, counts_folder, columns=None)
    # The newest of a bounded window of one-row epochs.
    return df.orderBy(F.col("committed_at").desc()).limit(1).select("crystals", "junk")


#: A thousand years: the file source then never takes a file for too old.
_ANY_AGE = "365000d"
#: New files whose names the driver keeps between two listings of the folders.
_WAITING_FILES = 1_000_000
#: Settings for many small triggers. By default each trigger starts a job only to look up its files again, and every
#: tenth one rewrites the list of all files seen so far, so that a backlog costs the square of its size.
_SMALL_TRIGGERS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.streaming.fileSource.log.compactInterval": "1000",
}


def _small_trigger_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` and those for small triggers, which other queries should not get."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | _SMALL_TRIGGERS).items():
        if session.conf.get(name, None) != value:
            # Settings given to the session's builder can be ones that no running session may change.
            with suppress(AnalysisException):
                session.conf.set(name, value)
    return session


def stream_classify_new_files(
    spark: SparkSession,
    result_folder: str,
    checkpoint: str,
    glob: str = CLASSIFY_GLOB,
    alias: tuple[str, str] | None = None,
    available_now: bool = False,
    interval: str = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Give each new file under ``glob`` its path verdict and append ``(id, crystal)`` rows.

    Files are new when they first appear, whatever their modification time:
    the source's age limit is set beyond any file date. The path rule reads
    no file bytes. With ``max_files_per_trigger`` the stream runs in a session
    of its own, so it is stopped and awaited by the returned query and not
    listed in ``spark.streams``.
    """
    if max_files_per_trigger:
        spark = _small_trigger_session(spark)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("maxFileAge", _ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxCachedFiles", _WAITING_FILES)
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    reader, directories = binary_file_reader(reader, glob)
    files = at_glob_depth(reader.load(directories), glob)
    path = F.col("path")
    if alias:
        path = rebase(path, as_uri(alias[0]).rstrip("/") + "/", alias[1])
    verdicts = conform_verdicts(files.select(path.alias("id"), path_verdict(path).alias("crystal")))
    if max_files_per_trigger:
        # A trigger of few files is one task's work, and gives one result file.
        verdicts = verdicts.coalesce(-(-int(max_files_per_trigger) // FILES_PER_TASK))
    writer = verdicts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_commit_epochs(result_folder, checkpoint))
    return _start(writer, available_now, interval)


def classify_uploads(
    uploads: DataFrame, model_path: str, batch_size: int = 64, positive: str = POSITIVE_CLASS, loader: str = POOLED_LINEAR,
) -> DataFrame:
    """``(filename, crystal)`` per upload; NULL when contents are NULL, not base64 or not an image.

    Works on a batch or a streaming DataFrame alike.
    """
    register_codecs(uploads.sparkSession)
    d = decode_uploads(uploads).select("filename", "bytes")
    imgs = d.select("filename", decode_image_column(F.col("bytes"), F.col("filename")).alias("image"))
    ranked = rank_images(imgs, model_path, batch_size, keep_invalid=True, loader=loader)
    return ranked.select("filename", top_class_verdict("classes", positive).alias("crystal"))


def stream_classify_uploads(
    spark: SparkSession,
    landing_folder: str,
    result_folder: str,
    checkpoint: str,
    model_path: str,
    batch_size: int = 64,
    available_now: bool = False,
    interval: str = "1 second",
    max_files_per_trigger: int | None = None,
    loader: str = POOLED_LINEAR,
) -> StreamingQuery:
    """Classify uploads as their Parquet files land in ``landing_folder``."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    uploads = reader.parquet(landing_folder)
    out = classify_uploads(uploads, model_path, batch_size, loader=loader)
    writer = out.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_commit_epochs(result_folder, checkpoint))
    return _start(writer, available_now, interval)


__all__ = [
    "classify_uploads",
    "upload_verdicts_by_day",
    "latest_counts",
    "stream_classify_new_files",
    "stream_classify_uploads",
    "stream_verdict_counts",
]


def upload_verdicts_by_day(uploads: DataFrame, model_path: str, batch_size: int = 64, loader: str = POOLED_LINEAR) -> DataFrame:
    """Per UTC day of the uploads' ``last_modified``: uploads, crystal and junk verdicts, and unclassifiable ones.

    Uploads without a modification time form one group with a NULL day.
    """
    register_codecs(uploads.sparkSession)
    d = decode_uploads(uploads).select("filename", "bytes", "last_modified")
    imgs = d.select("last_modified", decode_image_column(F.col("bytes"), F.col("filename")).alias("image"))
    ranked = rank_images(imgs, model_path, batch_size, keep_invalid=True, loader=loader)
    instant = F.timestamp_millis(F.col("last_modified").cast("long"))
    day = F.to_date(F.to_utc_timestamp(instant, F.current_timezone()))
    verdict = top_class_verdict("classes")
    return (
        ranked.select(day.alias("day"), verdict.alias("crystal"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_uploads"),
            F.count_if(F.col("crystal")).alias("crystals"),
            F.count_if(~F.col("crystal")).alias("junk"),
            F.count_if(F.col("crystal").isNull()).alias("unclassified"),
        )
    )
