"""Read text lines with their positions, including from hidden files that Spark's readers skip.

Spark treats a file whose name starts with ``_`` or ``.`` as metadata, and no option changes that.
Such a file is still divided into the usual splits here, and each task reads its own with PyArrow.
It must therefore be on a mounted path, HDFS, S3 or GCS.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from rollcall.sources.files import HadoopFileSystem, literal_path

_ROWS_PER_PARTITION_ID = 2**33
_SPLIT_BYTES = 128 * 2**20
_BATCH_BYTES = 4 * 2**20


def is_hidden(path: str) -> bool:
    return path.rpartition("/")[2].startswith(("_", "."))


def read_lines_with_position(
    spark: SparkSession, paths: Sequence[str], separator: str | None = None
) -> DataFrame:
    """Read each ``line_text`` with its sort keys: ``piece`` (file name), ``split`` and ``row``.

    Lines end at LF, CR or CRLF, unless ``separator`` selects just one of these. Row numbers
    depend on how the input is split, so they are only valid within a single read.
    """
    if len(paths) == 1 and is_hidden(paths[0]):
        return _read_hidden_file_lines(spark, paths[0], separator)
    return spark.read.text(
        [literal_path(path) for path in paths], lineSep=separator
    ).select(
        col("_metadata.file_name").alias("piece"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line_text"),
    )


def read_lines_without_header(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``line_text``, skipping the first file's header line without a shuffle."""
    # A file's first split is its largest, so it comes first in a partition, where rows start at 0.
    # Filtering by position preserves any later line that is identical to the header.
    is_header = (col("split") == 0) & (col("row") % _ROWS_PER_PARTITION_ID == 0)
    lines = read_lines_with_position(spark, paths[:1]).where(~is_header)
    if paths[1:]:
        lines = lines.union(read_lines_with_position(spark, paths[1:]))
    return lines.select("line_text")


def _read_hidden_file_lines(
    spark: SparkSession, path: str, separator: str | None
) -> DataFrame:
    """Read lines with PyArrow, each in the split where it starts. ``row`` is its byte offset."""
    hadoop_fs = HadoopFileSystem(spark, path)
    scheme, _, location = hadoop_fs.qualified(path).partition(":")
    folder, _, name = location.rpartition("/")
    root = (
        f"{folder}/" if scheme == "file" else f"{scheme.replace('s3a', 's3')}:{folder}"
    )
    split_bytes = _SPLIT_BYTES
    batch_bytes = _BATCH_BYTES

    # Nested functions are pickled by value, so executors do not need this package installed.
    def read_split(start: int) -> Iterator[pa.RecordBatch]:
        arrow_fs, parent = FileSystem.from_uri(root)
        with arrow_fs.open_input_file(f"{parent}/{name}") as stream:
            stream.seek(max(start - 1, 0))
            buffered = io.BufferedReader(stream, batch_bytes)
            # Latin-1 maps bytes to characters one to one, so string lengths equal byte counts.
            reader = io.TextIOWrapper(buffered, "latin-1", newline=separator or "")
            offset, end = (
                start and start - 1 + len(reader.readline()),
                start + split_bytes,
            )
            while offset < end and (lines := reader.readlines(batch_bytes)):
                offsets, values = [], []
                for line in lines:
                    if offset < end:
                        value = line.rstrip(separator or "\r\n").encode("latin-1")
                        offsets.append(offset)
                        values.append(
                            value if offset else value.removeprefix(codecs.BOM_UTF8)
                        )
                    offset += len(line)
                yield pa.record_batch(
                    {"split": [start] * len(offsets), "row": offsets, "line": values}
                )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch["id"].to_pylist():
                yield from read_split(start)

    split_offsets = range(0, hadoop_fs.size(path), split_bytes)
    splits = spark.range(0, split_offsets.stop, split_bytes, max(len(split_offsets), 1))
    lines = splits.mapInArrow(read_splits, "split long, row long, line binary")
    line_text = col("line").cast("string").alias("line_text")
    return lines.select(lit(name).alias("piece"), "split", "row", line_text)
