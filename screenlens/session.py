"""Session helpers: shared work folders and the JVM functions (image codecs, record framing, file reading).

Jobs that cut lineage or stage intermediate files write under the folder the
cluster names in ``spark.checkpoint.dir``: every executor can reach it, and it
survives the loss of any one of them.
"""

from __future__ import annotations

import hashlib
import os
import subprocess
import tempfile
import uuid
import zipfile
from importlib import resources

from pyspark.sql import SparkSession
from pyspark.sql import types as T

_PACKAGE = __name__.partition(".")[0]
_JVM_SOURCES = ("FileContents.java", "ImageCodec.java", "RecordFrames.java")

#: Names under which the JVM functions are registered in a session.
DECODE_FN = "screenlens_decode_image"
ENCODE_FN = "screenlens_encode_image"
FRAMES_FN = "screenlens_tfrecord_frames"
READ_FN = "screenlens_read_file"

#: Result of the TFRecord framing function.
FRAMES_STRUCT = T.StructType(
    [
        T.StructField("payloads", T.ArrayType(T.BinaryType()), True),
        T.StructField("stop", T.LongType(), True),
        T.StructField("size", T.LongType(), True),
    ]
)

#: Spark's image struct, as produced by the "image" data source.
IMAGE_STRUCT = T.StructType(
    [
        T.StructField("origin", T.StringType(), True),
        T.StructField("height", T.IntegerType(), True),
        T.StructField("width", T.IntegerType(), True),
        T.StructField("nChannels", T.IntegerType(), True),
        T.StructField("mode", T.IntegerType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    When it is unset, a local-mode session (one machine, so a local folder is
    shared by all its executors) gets a new temporary folder; a cluster
    session gets an error, as a machine-local folder would not be shared.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            # The context has no checkpoint folder yet: give it the configured one.
            d = ensure_checkpoint_dir(spark, d)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
            )
        d = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="screenlens-"))
    return d.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/screenlens/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, setting ``fallback`` only when none is set."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        spark.sparkContext.setCheckpointDir(fallback)
        d = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def _codec_jar(spark: SparkSession) -> str:
    """Build (once per source version) the jar holding the JVM functions.

    The session setting ``spark.screenlens.codecJar`` (or the environment
    variable ``SCREENLENS_CODEC_JAR``) may name a prebuilt jar, as a cluster
    deployment would ship one; otherwise the driver compiles the bundled
    sources against the class path of its own running JVM, and ``ADD JAR``
    distributes the jar to executors. The sources are read as package
    resources, so the package may itself be imported from a zip file.
    """
    prebuilt = spark.conf.get("spark.screenlens.codecJar", None) or os.environ.get("SCREENLENS_CODEC_JAR")
    if prebuilt:
        return prebuilt
    sources = {n: resources.files(_PACKAGE).joinpath("jvm", n).read_bytes() for n in _JVM_SOURCES}
    digest = hashlib.sha256(b"".join(sources.values())).hexdigest()[:16]
    out_dir = os.path.join(tempfile.gettempdir(), f"screenlens-codec-{digest}")
    jar = os.path.join(out_dir, "screenlens-codec.jar")
    if os.path.exists(jar):
        return jar
    class_path = spark._jvm.java.lang.System.getProperty("java.class.path")
    with tempfile.TemporaryDirectory(prefix="screenlens-codec-build-") as build:
        classes = os.path.join(build, "classes")
        os.makedirs(classes)
        for name, source in sources.items():
            with open(os.path.join(build, name), "wb") as fh:
                fh.write(source)
        tmp_jar = os.path.join(build, "codec.jar")
        _run_tool("javac", "-nowarn", "-cp", class_path, "-d", classes, *(os.path.join(build, n) for n in sources))
        _run_tool("jar", "cf", tmp_jar, "-C", classes, ".")
        os.makedirs(out_dir, exist_ok=True)
        os.replace(tmp_jar, jar)
    return jar


def _run_tool(*command: str) -> None:
    """Run a JDK tool; its own messages are in the error when it fails."""
    done = subprocess.run(command, capture_output=True, text=True)
    if done.returncode:
        raise RuntimeError(f"{command[0]} failed: {done.stderr.strip() or done.stdout.strip()}")


def register_codecs(spark: SparkSession) -> None:
    """Register the executor-side image decoder, image encoder, TFRecord framing and file reading in this session."""
    if all(spark.catalog.functionExists(f) for f in (DECODE_FN, ENCODE_FN, FRAMES_FN, READ_FN)):
        return
    jar = _codec_jar(spark)
    spark.sql(f"ADD JAR '{jar}'")
    spark.udf.registerJavaFunction(DECODE_FN, "screenlens.jvm.ImageCodec$Decode", IMAGE_STRUCT)
    spark.udf.registerJavaFunction(ENCODE_FN, "screenlens.jvm.ImageCodec$Encode", T.BinaryType())
    spark.udf.registerJavaFunction(FRAMES_FN, "screenlens.jvm.RecordFrames", FRAMES_STRUCT)
    spark.udf.registerJavaFunction(READ_FN, "screenlens.jvm.FileContents", T.BinaryType())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers, once per application.

    Pixel operators, file writers and archive readers run Python on the
    executors; shipping the package with ``addPyFile`` means they never rely on
    the driver's working directory being present on worker machines.
    """
    sc = spark.sparkContext
    key = "spark.screenlens.shipped"
    if sc.getLocalProperty(key) == "1" or getattr(sc, "_screenlens_shipped", False):
        return
    out_dir = tempfile.mkdtemp(prefix="screenlens-pkg-")
    zpath = os.path.join(out_dir, "screenlens.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        _zip_resources(zf, resources.files(_PACKAGE), _PACKAGE)
    sc.addPyFile(zpath)
    sc._screenlens_shipped = True


def _zip_resources(zf: zipfile.ZipFile, folder, name: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _zip_resources(zf, entry, f"{name}/{entry.name}")
        elif entry.name.endswith((".py", ".java", ".sql", ".json")):
            zf.writestr(f"{name}/{entry.name}", entry.read_bytes())


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and return a frame reading it.

    Used where one expensive pass (decoding, parsing, hashing bytes) feeds
    several outputs, and to keep recovery after a lost executor from
    recomputing long lineages.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
