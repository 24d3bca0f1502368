"""Image operators: decode, normalise, mirror, rotate, augment, encode and measure.

Decoding and encoding run in the JVM (see ``screenlens.session``). Pixel
transforms run as ``mapInArrow`` over Arrow batches with NumPy: each image
enters Python once, other columns pass through untouched, and output batches
are cut to a bounded size so that an eightfold augmentation of large images
never builds one huge batch.

Images use Spark's image struct ``(origin, height, width, nChannels, mode,
data)`` with row-major pixels in blue, green, red order. Rows whose bytes did
not decode (height -1) cannot be transformed and are left out by the pixel
operators.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenlens.session import DECODE_FN, ENCODE_FN, IMAGE_STRUCT, register_codecs, ship_package

#: OpenCV type code for 8-bit, 3-channel images, as Spark's image source uses.
MODE_8UC3 = 16
#: Upper bound on the pixel bytes of one output Arrow batch.
MAX_BATCH_BYTES = 64 << 20


# --------------------------------------------------------------------------- decode / encode


def decode_image_column(content, origin) -> Column:
    """Decode encoded bytes to the image struct (dimensions -1 when not an image)."""
    return F.call_function(DECODE_FN, content, origin)


def decode_images(
    df: DataFrame,
    content_col: str = "content",
    path_col: str = "path",
    image_col: str = "image",
    drop_invalid: bool = False,
    fail_invalid: bool = False,
) -> DataFrame:
    """Add the decoded image struct.

    Undecodable rows keep an image with dimensions -1; ``drop_invalid`` drops
    them and ``fail_invalid`` fails the job naming the first such path.
    """
    register_codecs(df.sparkSession)
    out = df.withColumn(image_col, decode_image_column(F.col(content_col), F.col(path_col)))
    if fail_invalid:
        img = F.col(image_col)
        message = F.concat(F.lit("not a readable image: "), F.col(path_col).cast("string"))
        out = out.withColumn(image_col, F.when(img.getField("height") <= 0, F.raise_error(message)).otherwise(img))
    if drop_invalid:
        out = out.where(F.col(f"{image_col}.height") > 0)
    return out


def is_valid_image(image_col: str = "image") -> Column:
    return F.col(image_col).isNotNull() & (F.col(f"{image_col}.height") > 0)


def encode_images(df: DataFrame, image_col: str = "image", out_col: str = "encoded", fmt: str = "jpeg", quality: int = 75) -> DataFrame:
    """Encode images to JPEG (default quality 75) or a lossless format such as PNG, in the JVM."""
    register_codecs(df.sparkSession)
    img = F.col(image_col)
    return df.withColumn(
        out_col,
        F.call_function(
            ENCODE_FN,
            img.getField("height"),
            img.getField("width"),
            img.getField("nChannels"),
            img.getField("data"),
            F.lit(fmt),
            F.lit(int(quality)),
        ),
    )


# --------------------------------------------------------------------------- pixel maths (NumPy)


def to_array(height: int, width: int, n_channels: int, data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, n_channels)


def normalize_array(a: np.ndarray) -> np.ndarray:
    """Three channels in B, G, R order: grey is copied to all three, alpha is dropped."""
    c = a.shape[2]
    if c == 3:
        return a
    if c == 1:
        return np.repeat(a, 3, axis=2)
    if c == 4:
        return a[:, :, :3]
    raise ValueError(f"unsupported channel count {c}")


def mirror_array(a: np.ndarray) -> np.ndarray:
    """Left-right flip: out(x, y) = in(w-1-x, y)."""
    return a[:, ::-1, :]


def rotate_array(a: np.ndarray, degrees: int, expand: bool = False) -> np.ndarray:
    """Counter-clockwise rotation about the centre on the original canvas, padding with black.

    With ``expand`` the canvas turns with the image (width and height swap at
    90 and 270 degrees), so nothing is cropped.
    """
    if degrees not in (0, 90, 180, 270):
        raise ValueError("degrees must be 0, 90, 180 or 270")
    h, w = a.shape[:2]
    turned = np.rot90(a, degrees // 90)
    if expand or degrees in (0, 180):
        return turned
    # Where the canvas starts on the turned image; the centre's rounding depends on the direction.
    if degrees == 90:
        top, left = w - 1 - (w + h - 1) // 2, (h - w + 1) // 2
    else:
        top, left = (w - h + 1) // 2, h - 1 - (w + h - 1) // 2
    out = np.zeros_like(a)
    rows = slice(max(0, -top), min(h, w - top))
    columns = slice(max(0, -left), min(w, h - left))
    out[rows, columns] = turned[rows.start + top : rows.stop + top, columns.start + left : columns.stop + left]
    return out


def variant_array(a: np.ndarray, k: int) -> np.ndarray:
    """Variant k of 0..7: mirrored when k is odd, then rotated by 90 * (k div 2) degrees."""
    if k % 2 == 1:
        a = mirror_array(a)
    return rotate_array(a, 90 * (k // 2))


@lru_cache(maxsize=4)
def _weights(size: int) -> np.ndarray:
    return np.arange(1, size + 1, dtype=np.int64)


def pixel_checksum(a: np.ndarray) -> int:
    """Sum of v * (offset + 1) over the row-major B, G, R bytes; tells flips apart."""
    flat = np.ascontiguousarray(a).reshape(-1)
    return int(np.dot(flat.astype(np.int64), _weights(flat.size)))


def channel_means(a: np.ndarray) -> tuple[float, float, float, float]:
    """Unfloored means of the blue, green and red bytes and of all bytes."""
    m = a.reshape(-1, a.shape[2]).mean(axis=0, dtype=np.float64)
    return float(m[0]), float(m[1]), float(m[2]), float(a.mean(dtype=np.float64))


# --------------------------------------------------------------------------- mapInArrow runner

_EXTRA_ARROW = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}

_IMAGE_ARROW = pa.struct(
    [
        ("origin", pa.string()),
        ("height", pa.int32()),
        ("width", pa.int32()),
        ("nChannels", pa.int32()),
        ("mode", pa.int32()),
        ("data", pa.binary()),
    ]
)


def _image_array(items: list) -> pa.StructArray:
    """Image structs from ``(origin, height, width, bytes)`` tuples (None for a NULL image), built column-wise."""
    present = [t is not None for t in items]
    cols = list(zip(*[t if t is not None else (None, None, None, None) for t in items])) or [[], [], [], []]
    n = len(items)
    mask = pa.array([not p for p in present], pa.bool_())
    return pa.StructArray.from_arrays(
        [
            pa.array(cols[0], pa.string()),
            pa.array(cols[1], pa.int32()),
            pa.array(cols[2], pa.int32()),
            pa.array([3 if p else None for p in present], pa.int32()),
            pa.array([MODE_8UC3 if p else None for p in present], pa.int32()),
            pa.array(cols[3], pa.binary()),
        ],
        fields=list(_IMAGE_ARROW),
        mask=mask if n and not all(present) else None,
    )


def map_images(
    df: DataFrame,
    fn: Callable[[np.ndarray], Iterator[tuple[np.ndarray | None, dict]]],
    extras: Sequence[tuple[str, str]] = (),
    image_col: str = "image",
    keep_image: bool = True,
    batch_fn: Callable[[list[np.ndarray]], list[list[tuple[np.ndarray | None, dict]]]] | None = None,
    batch_size: int = 64,
    keep_invalid: bool = False,
) -> DataFrame:
    """Apply ``fn`` to each normalised image, one output row per item it yields.

    ``fn`` gets the 3-channel array and yields ``(array or None, extra values)``;
    ``extras`` names and types the extra columns. Other input columns are
    repeated on every output row. Undecodable rows yield nothing.

    With ``batch_fn`` instead, images are handed over in lists of at most
    ``batch_size`` (for models whose cost is one call per batch), and it
    returns, per image, the list of ``(array or None, extra values)``.

    With ``keep_invalid`` an undecodable row gives one output row whose image
    and extra columns are NULL.
    """
    ship_package(df.sparkSession)
    in_schema = df.schema
    passthrough = [f for f in in_schema.fields if f.name != image_col]
    out_fields = list(passthrough)
    if keep_image:
        out_fields.append(T.StructField(image_col, IMAGE_STRUCT, True))
    ddl_types = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
                 "array<double>": T.ArrayType(T.DoubleType()), "array<string>": T.ArrayType(T.StringType())}
    for name, typ in extras:
        out_fields.append(T.StructField(name, ddl_types[typ], True))
    out_schema = T.StructType(out_fields)
    pass_names = [f.name for f in passthrough]
    extra_names = [n for n, _ in extras]
    extra_types = [_EXTRA_ARROW[t] for _, t in extras]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            images = batch.column(image_col)
            heights = images.field("height").to_pylist()
            widths = images.field("width").to_pylist()
            chans = images.field("nChannels").to_pylist()
            origins = images.field("origin").to_pylist()
            datas = images.field("data")
            valid = images.is_valid().to_pylist() if images.null_count else [True] * len(batch)
            take: list[int] = []
            out_imgs: list = []
            out_extra: list[list] = [[] for _ in extras]
            size = 0

            def flush():
                rb_cols = [batch.column(n).take(pa.array(take, pa.int64())) for n in pass_names]
                names = list(pass_names)
                if keep_image:
                    rb_cols.append(_image_array(out_imgs))
                    names.append(image_col)
                for n, t, vals in zip(extra_names, extra_types, out_extra):
                    rb_cols.append(pa.array(vals, t))
                    names.append(n)
                return pa.RecordBatch.from_arrays(rb_cols, names=names)

            def results():
                chunk_idx: list[int] = []
                chunk: list[np.ndarray] = []
                for i in range(len(batch)):
                    h, w, c = heights[i], widths[i], chans[i]
                    if not valid[i] or h is None or h <= 0 or w <= 0:
                        if keep_invalid:
                            yield i, None, [(None, {})]
                        continue
                    # Zero-copy view of the Arrow buffer; transforms build new arrays.
                    arr = normalize_array(to_array(h, w, c, datas[i].as_buffer()))
                    if batch_fn is None:
                        yield i, arr, fn(arr)
                        continue
                    chunk_idx.append(i)
                    chunk.append(arr)
                    if len(chunk) >= batch_size:
                        yield from zip(chunk_idx, chunk, batch_fn(chunk))
                        chunk_idx, chunk = [], []
                if chunk:
                    yield from zip(chunk_idx, chunk, batch_fn(chunk))

            for i, arr, produced in results():
                for out, vals in produced:
                    take.append(i)
                    if keep_image and arr is None:
                        out_imgs.append(None)
                    elif keep_image:
                        o = np.ascontiguousarray(out if out is not None else arr)
                        out_imgs.append((origins[i], int(o.shape[0]), int(o.shape[1]), o.tobytes()))
                        size += o.nbytes
                    for j, n in enumerate(extra_names):
                        out_extra[j].append(vals.get(n))
                    if size >= MAX_BATCH_BYTES:
                        yield flush()
                        take, out_imgs, out_extra, size = [], [], [[] for _ in extras], 0
                        # flush() reads these names from the enclosing scope
            if take:
                yield flush()

    return df.mapInArrow(run, out_schema)


# --------------------------------------------------------------------------- operators


def normalize_channels(df: DataFrame, image_col: str = "image", with_checksum: bool = False,
                       keep_image: bool = True, keep_invalid: bool = False) -> DataFrame:
    """Three channels in true colour for every decodable image.

    ``keep_image=False`` returns only the other columns and the checksum, so
    no pixels travel back from Python. ``keep_invalid`` keeps undecodable
    rows with a NULL image.
    """

    def fn(a):
        yield a, ({"checksum": pixel_checksum(a)} if with_checksum else {})

    extras = [("checksum", "bigint")] if with_checksum else []
    return map_images(df, fn, extras, image_col, keep_image=keep_image, keep_invalid=keep_invalid)


def mirror_images(df: DataFrame, image_col: str = "image", with_checksum: bool = False,
                  keep_image: bool = True) -> DataFrame:
    """Left-right flip of every decodable image."""

    def fn(a):
        m = mirror_array(a)
        yield m, ({"checksum": pixel_checksum(m)} if with_checksum else {})

    extras = [("checksum", "bigint")] if with_checksum else []
    return map_images(df, fn, extras, image_col, keep_image=keep_image)


def rotate_images(
    df: DataFrame, degrees: Sequence[int] = (0, 90, 180, 270), image_col: str = "image", with_checksum: bool = False,
    expand: bool = False, keep_image: bool = True,
) -> DataFrame:
    """One row per (image, angle): counter-clockwise rotation on the original canvas (or an expanded one)."""

    def fn(a):
        for d in degrees:
            r = rotate_array(a, d, expand)
            vals = {"degrees": d}
            if with_checksum:
                vals["checksum"] = pixel_checksum(r)
            yield r, vals

    extras = [("degrees", "int")] + ([("checksum", "bigint")] if with_checksum else [])
    return map_images(df, fn, extras, image_col, keep_image=keep_image)


def augment_images(
    df: DataFrame, variants: Sequence[int] = range(8), image_col: str = "image", with_checksum: bool = False,
    keep_image: bool = True, keep_invalid: bool = False,
) -> DataFrame:
    """All eight mirrored and rotated variants of every decodable image, in one pass."""

    def fn(a):
        for k in variants:
            v = variant_array(a, k)
            vals = {"variant": k}
            if with_checksum:
                vals["checksum"] = pixel_checksum(v)
            yield v, vals

    extras = [("variant", "int")] + ([("checksum", "bigint")] if with_checksum else [])
    return map_images(df, fn, extras, image_col, keep_image=keep_image, keep_invalid=keep_invalid)


def image_channel_means(df: DataFrame, image_col: str = "image", keep_image: bool = False) -> DataFrame:
    """Unfloored channel means ``mean_b, mean_g, mean_r`` and ``brightness`` (mean of all bytes)."""

    def fn(a):
        b, g, r, m = channel_means(a)
        yield None, {"mean_b": b, "mean_g": g, "mean_r": r, "brightness": m}

    extras = [("mean_b", "double"), ("mean_g", "double"), ("mean_r", "double"), ("brightness", "double")]
    return map_images(df, fn, extras, image_col, keep_image=keep_image)


def image_shapes(df: DataFrame, image_col: str = "image") -> DataFrame:
    """Stored width, height and channel count (-1 for all three when the bytes do not decode)."""
    img = F.col(image_col)
    bad = img.isNull() | (img.getField("height") <= 0)
    return df.withColumns(
        {
            "width": F.when(bad, F.lit(-1)).otherwise(img.getField("width")),
            "height": F.when(bad, F.lit(-1)).otherwise(img.getField("height")),
            "n_channels": F.when(bad, F.lit(-1)).otherwise(img.getField("nChannels")),
        }
    )


def raw_pixel_sums(df: DataFrame, image_col: str = "image", out_col: str = "pixel_sum") -> DataFrame:
    """Sum of all stored channel bytes (alpha included) per image; -1 when the bytes did not decode."""
    ship_package(df.sparkSession)
    out_schema = df.select("*", F.lit(0).cast("bigint").alias(out_col)).schema

    def run(batches):
        for batch in batches:
            images = batch.column(image_col)
            heights = images.field("height").to_pylist()
            datas = images.field("data")
            valid = images.is_valid().to_pylist()
            sums = []
            for i, h in enumerate(heights):
                if not valid[i] or h is None or h <= 0:
                    sums.append(-1)
                else:
                    sums.append(int(np.frombuffer(datas[i].as_buffer(), dtype=np.uint8).sum(dtype=np.int64)))
            yield batch.append_column(out_col, pa.array(sums, pa.int64()))

    return df.mapInArrow(run, out_schema)
