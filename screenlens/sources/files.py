"""File sources and sinks: list a tree as bytes, decode it, and write one file per row.

The driver only expands the folders of a glob; tasks list the files in them,
and the listing stays distributed, so that the driver's memory does not grow
with the number of files. As with Spark's ``binaryFile`` source, hidden names
(``_x``, ``.x``) and empty files are skipped, and ``content`` is read only when a
later operator uses it. Writing uses a Python data source whose tasks write
each row to its own path through one filesystem client per task, so that
retried tasks leave the same files.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from itertools import islice

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from screenlens.functions.paths import rebase
from screenlens.operators.images import MAX_BATCH_BYTES, decode_images
from screenlens.session import READ_FN, register_codecs, ship_package, work_dir

#: Default glob of the image tree: bucket, split folder, class folder, file.
TREE_GLOB = "s3a://*/*/*/*.jpeg"
#: Default glob of the classification job (split folders only).
CLASSIFY_GLOB = "s3a://*/*-jpg/*/*.jpeg"


def as_uri(root: str) -> str:
    """``file:/abs/path`` for a local path in any spelling; other URIs unchanged."""
    if root.startswith("file:"):
        return re.sub(r"^file:/+", "file:/", root)
    if "://" in root:
        return root
    return "file:" + os.path.abspath(root)


def _local_path(uri: str) -> str | None:
    if uri.startswith("file:"):
        p = uri[5:]
        while p.startswith("//"):
            p = p[1:]
        return p
    if "://" not in uri:
        return uri
    return None


def map_root(path: str, from_prefix: str | None, to_prefix: str | None) -> str:
    if from_prefix is not None and path.startswith(from_prefix):
        return (to_prefix or "") + path[len(from_prefix):]
    return path


# --------------------------------------------------------------------------- reading


_WILDCARDS = set("*?[{")
#: Schemes whose folders :class:`FileClient` can list; others go through the binary-file source.
CLIENT_SCHEMES = {"file", "hdfs", "s3", "s3a", "s3n", "gs", "gcs", "abfs", "abfss"}
#: Names that Spark's own file sources skip.
_HIDDEN = re.compile(r"^\.|^_[^=]*$|\._COPYING_$")
#: Most tasks of a listing, and the rows in one of its batches.
MAX_LISTING_TASKS, LISTING_BATCH = 1000, 10_000
#: How many listed files, or bytes of them, one task reads.
FILES_PER_TASK, BYTES_PER_TASK = 4000, 64 << 20


def split_glob(glob: str) -> tuple[str, str | None]:
    """``(directory glob, file-name pattern)`` for a glob whose last segment has wildcards.

    Expanding a glob down to single files makes the driver resolve every file
    as its own root path, which is slow for millions of files. Globbing only
    the directories and filtering names with ``pathGlobFilter`` keeps the
    listing a parallel directory scan.
    """
    head, _, last = glob.rstrip("/").rpartition("/")
    if head and _WILDCARDS & set(last) and not ({"{", "["} & set(last)):
        return head, last
    return glob, None


def binary_file_reader(reader, glob: str):
    """Apply a glob to a binary-file reader (batch or streaming): returns ``(reader, path)``."""
    directories, names = split_glob(glob)
    if names is not None:
        reader = reader.option("pathGlobFilter", names)
    return reader, directories


def at_glob_depth(files: DataFrame, glob: str) -> DataFrame:
    """Keep the listed files as deep in the tree as ``glob``, under one spelling of local paths.

    A directory glob also matches plain files; filtering names alone would
    list a file that lies one level too high. The binary-file source reports
    names as they are stored, so a ``%`` in a name is never decoded.
    """
    files = files.withColumn("path", F.regexp_replace("path", r"^file:/+", "file:/"))
    if split_glob(glob)[1] is None or "{" in glob:
        return files
    depth = re.sub(r"^file:/+", "file:/", as_uri(glob.rstrip("/"))).count("/")
    return files.where(F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))) == depth)


def scan_binary_files(
    spark: SparkSession, glob: str, alias: tuple[str, str] | None = None, num_partitions: int | None = None,
) -> DataFrame:
    """``(path, modification_time, length, content)`` for every listed file matching ``glob``.

    ``alias=(listed_root, canonical_root)`` reports files listed under a mount
    or mirror with the ids of their canonical location, for example a local
    copy of ``s3a://`` objects. A glob that matches nothing is an error.
    The files are dealt to tasks by their number and size, or to
    ``num_partitions`` tasks; only names are moved for that.
    """
    directories, names = split_glob(glob)
    if names is not None and _scheme(directories) in CLIENT_SCHEMES:
        df = _listed_files(spark, directories, names, num_partitions)
    else:
        df = _indexed_files(spark, glob, num_partitions)
    if df is None:
        # The folders matched but no file name did: the glob matches nothing.
        raise FileNotFoundError(f"no file matches {glob}")
    path = F.regexp_replace("path", r"^file:/+", "file:/")
    if alias:
        listed, canonical = alias
        path = rebase(path, as_uri(listed).rstrip("/") + "/", canonical)
    return df.select(
        path.alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def _indexed_files(spark: SparkSession, glob: str, num_partitions: int | None) -> DataFrame | None:
    """The files as the binary-file source lists them; None when no name matches."""
    reader, directories = binary_file_reader(spark.read.format("binaryFile"), glob)
    df = at_glob_depth(reader.load(directories), glob)
    if split_glob(glob)[1] is not None and df.select("path").isEmpty():
        return None
    return df.repartition(num_partitions) if num_partitions else df


def _listed_files(spark: SparkSession, directories: str, names: str, num_partitions: int | None) -> DataFrame | None:
    """The files in all folders that match, listed by tasks and dealt evenly for reading; None when there are none."""
    register_codecs(spark)
    ship_package(spark)
    folders = _matching_folders(spark, directories)
    if not folders:
        raise FileNotFoundError(f"no folder matches {directories}")

    def run(batches):
        client = FileClient()
        for batch in batches:
            for folder in batch.column("folder").to_pylist():
                found = ((f"{folder.rstrip('/')}/{n}", ms, size) for n, size, ms in client.files_in(folder)
                         if size > 0 and fnmatchcase(n, names) and not _HIDDEN.search(n))
                while rows := list(islice(found, LISTING_BATCH)):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["path", "ms", "length"])

    slices = spark.sparkContext.parallelize([(f,) for f in folders], min(len(folders), MAX_LISTING_TASKS))
    columns = "path string, ms bigint, length bigint"
    # Stored, so that all readers of the listing see the same files and no folder is listed twice.
    stored = work_dir(spark, "listing")
    spark.createDataFrame(slices, "folder string").mapInArrow(run, columns).write.parquet(stored)
    listing = spark.read.schema(columns).parquet(stored)
    count, size = listing.agg(F.count(F.lit(1)), F.sum("length")).first()
    if not count:
        return None
    parts = num_partitions or _reading_tasks(spark, count, size)
    return listing.repartition(parts, "path").select(
        "path", F.timestamp_millis("ms").alias("modificationTime"), "length", F.call_function(READ_FN, "path").alias("content")
    )


def _reading_tasks(spark: SparkSession, count: int, size: int) -> int:
    return max(spark.sparkContext.defaultParallelism, count // FILES_PER_TASK, size // BYTES_PER_TASK)


def deal_files(files: DataFrame) -> DataFrame:
    """Stored files ``(path, length, content, ...)``, dealt anew when one task would read too many of them.

    A task reads whole row groups of a Parquet table, and one row group can hold
    a million small files, which a single task would then decode or write.
    """
    tasks = files.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"))
    count, size, most, largest = (v or 0 for v in tasks.agg(F.sum("n"), F.sum("size"), F.max("n"), F.max("size")).first())
    if most <= FILES_PER_TASK and largest <= BYTES_PER_TASK:
        return files
    return files.repartition(_reading_tasks(files.sparkSession, count, size), "path")


def _scheme(address: str) -> str:
    return address.partition("://")[0] if "://" in address else "file"


def _matching_folders(spark: SparkSession, glob: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(as_uri(glob))
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [status.getPath().toString() for status in found if status.isDirectory()]


def scan_images(
    spark: SparkSession,
    glob: str,
    num_partitions: int | None = None,
    drop_invalid: bool = False,
    alias: tuple[str, str] | None = None,
) -> DataFrame:
    """Decode each listed file to Spark's image struct: ``(path, length, image)``.

    Undecodable bytes give an image with dimensions -1 unless ``drop_invalid``.
    ``num_partitions`` sets how many tasks read and decode the files, and never
    changes the rows.
    """
    files = scan_binary_files(spark, glob, alias, num_partitions and int(num_partitions)).select("path", "length", "content")
    return decode_images(files, drop_invalid=drop_invalid).drop("content")


# --------------------------------------------------------------------------- writing


#: Schemes of stores where a file becomes visible whole when its upload ends, so that it needs no rename.
OBJECT_STORES = {"s3", "gs", "gcs", "abfs", "abfss"}


@dataclass
class FilesWritten(WriterCommitMessage):
    count: int


class FileClient:
    """Reads and writes whole files by their address, over one connection per scheme and host.

    Names are used as they are stored: spaces and ``%`` need no escapes. A new
    file appears whole. On local disks and object stores a file that exists is
    replaced at once; HDFS has no such call, so there it is rewritten in place.
    """

    def __init__(self, connect: Callable[[str], tuple[pafs.FileSystem, str]] = pafs.FileSystem.from_uri):
        self._connect = connect
        self._connections: dict[str, tuple[pafs.FileSystem, str]] = {}

    def find(self, target: str) -> tuple[pafs.FileSystem, str]:
        """The filesystem that holds ``target``, and its path there."""
        local = _local_path(target)
        if local is not None:
            return self._connections.setdefault("file", (pafs.LocalFileSystem(), ""))[0], local
        scheme, _, rest = target.partition("://")
        host, _, key = rest.partition("/")
        root = f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{host}"
        if root not in self._connections:
            self._connections[root] = self._connect(root)
        fs, base = self._connections[root]
        return fs, f"{base.rstrip('/')}/{key}"

    def write(self, target: str, data: bytes) -> None:
        fs, path = self.find(target)
        local = fs.type_name == "local"
        if local and not os.path.isabs(path):
            raise ValueError(f"refusing to write a relative path: {target!r}")
        in_place = fs.type_name in OBJECT_STORES or (not local and fs.get_file_info(path).type == pafs.FileType.File)
        parent, _, name = path.rpartition("/")
        written = path if in_place else f"{parent}/.{name[:80]}.tmp-{uuid.uuid4().hex}"
        if not in_place:
            fs.create_dir(parent)
        with fs.open_output_stream(written) as out:
            out.write(data)
        if not in_place:
            fs.move(written, path)

    def files_in(self, folder: str) -> Iterator[tuple[str, int, int]]:
        """``(name, length, modification time in ms)`` of each file directly in ``folder``."""
        fs, path = self.find(folder)
        if fs.type_name == "local":
            # One entry at a time, however many files the folder holds.
            with os.scandir(path) as entries:
                for entry in entries:
                    if entry.is_file():
                        stat = entry.stat()
                        yield entry.name, stat.st_size, stat.st_mtime_ns // 1_000_000
            return
        for info in fs.get_file_info(pafs.FileSelector(path)):
            if info.type == pafs.FileType.File:
                yield info.base_name, info.size, (info.mtime_ns or 0) // 1_000_000

    def read(self, target: str) -> bytes | None:
        """The file's bytes; None when there is no such file."""
        fs, path = self.find(target)
        try:
            with fs.open_input_file(path) as fh:
                return fh.read()
        except FileNotFoundError:
            return None


def with_content(batch: pa.RecordBatch, contents: Iterable[bytes | None]) -> Iterator[pa.RecordBatch]:
    """The batch with a ``content`` column, cut into pieces whenever about 64 MB have been read."""
    start, held, size = 0, [], 0
    for stop, content in enumerate(contents, 1):
        held.append(content)
        size += len(content or b"")
        if size >= MAX_BATCH_BYTES or stop == batch.num_rows:
            yield batch.slice(start, stop - start).append_column("content", pa.array(held, pa.binary()))
            start, held, size = stop, [], 0


class FileTreeWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, client: Callable[[], FileClient] = FileClient):
        self.from_prefix = options.get("rebase_from")
        self.to_prefix = options.get("rebase_to")
        self.reject_dir = options.get("reject_dir")
        self.client = client

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FilesWritten:
        client = self.client()
        count = 0
        rejects: list[tuple[str | None, int | None]] = []
        for batch in iterator:
            contents = batch["content"]
            for i, path in enumerate(batch["path"].to_pylist()):
                if path is not None and contents[i].is_valid:
                    client.write(map_root(path, self.from_prefix, self.to_prefix), contents[i].as_py())
                    count += 1
                elif self.reject_dir:
                    rejects.append((batch["reject"][i].as_py(), batch["reject_length"][i].as_py()))
        if rejects:
            self._write_rejects(client, rejects)
        return FilesWritten(count)

    def _write_rejects(self, client: FileClient, rejects: list[tuple[str | None, int | None]]) -> None:
        """This task's rejected rows as one Parquet file, named by partition so a retry replaces it."""
        context = TaskContext.get()
        part = f"part-{context.partitionId():05d}" if context else f"part-{uuid.uuid4().hex}"
        paths, lengths = zip(*rejects)
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.table({"path": pa.array(paths, pa.string()), "length": pa.array(lengths, pa.int64())}), buffer)
        client.write(f"{self.reject_dir.rstrip('/')}/{part}.parquet", buffer.getvalue().to_pybytes())


class FileTreeSource(DataSource):
    """Write-only data source: each ``(path, content)`` row becomes the file at ``path``."""

    @classmethod
    def name(cls) -> str:
        return "screenlens_file_tree"

    def schema(self) -> str:
        return "path string, content binary"

    def writer(self, schema, overwrite: bool) -> FileTreeWriter:
        return FileTreeWriter(self.options)


def _register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(FileTreeSource)


def write_files(
    df: DataFrame,
    path_col: str = "path",
    content_col: str = "content",
    rebase_to: tuple[str, str] | None = None,
    reject_dir: str | None = None,
) -> None:
    """Write each row's bytes to its own file at its path, overwriting (see :class:`FileClient`).

    ``rebase_to=(prefix, root)`` writes paths that start with ``prefix`` under
    ``root`` instead (``("s3a://", "/mnt/copy/")`` puts ``s3a://b/k`` at
    ``/mnt/copy/b/k``). A row whose path or bytes are NULL gives no file. With
    ``reject_dir``, such rows are written there as Parquet rows ``(path,
    length)``, taken from the columns ``reject`` and ``reject_length``, so one
    pass both writes the good outputs and lists what could not be written.
    """
    _register(df.sparkSession)
    cols = [F.col(path_col).alias("path"), F.col(content_col).alias("content")]
    if reject_dir:
        cols += [F.col("reject"), F.col("reject_length").cast("bigint")]
    w = df.select(*cols).write.format(FileTreeSource.name())
    if rebase_to:
        prefix, root = rebase_to
        w = w.option("rebase_from", prefix).option("rebase_to", root.rstrip("/") + "/")
    if reject_dir:
        w = w.option("reject_dir", reject_dir)
    w.mode("append").save()


def read_files(df: DataFrame, path_col: str = "path", rebase_to: tuple[str, str] | None = None) -> DataFrame:
    """Read each row's file directly by path (empty and hidden files included): adds ``content``.

    A missing file gives NULL content. Batches are cut at about 64 MB of file bytes.
    """
    ship_package(df.sparkSession)
    prefix, root = rebase_to if rebase_to else (None, None)
    root = root.rstrip("/") + "/" if root else None
    out_schema = df.select("*", F.lit(None).cast("binary").alias("content")).schema

    def run(batches):
        client = FileClient()
        for batch in batches:
            paths = batch.column(path_col).to_pylist()
            yield from with_content(batch, (client.read(map_root(p, prefix, root)) if p is not None else None for p in paths))

    return df.mapInArrow(run, out_schema)
