"""Strict parsing of CSV uploads: every non-empty line is loaded or rejected with a reason."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rollcall.functions.casts import parse
from rollcall.functions.csv_text import (
    get_field_value,
    is_valid_csv_line,
    has_unclosed_quote,
    split_fields,
    unquote_field,
)
from rollcall.operators.skew import salted_join
from rollcall.operators.timelines import Timelines
from rollcall.session import materialize
from rollcall.sources.files import HadoopFileSystem
from rollcall.sources.store import Store
from rollcall.sources.text_lines import (
    is_hidden,
    read_lines_without_header,
    read_lines_with_position,
)

# Strings treated as null by typed reads and type inference.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

SUFFIX = ".csv"
MAX_RECORD_BYTES = 128 * 2**20

_LINES_PER_CHUNK = 100
_PIECE_COLUMNS = ("record_id", "piece_no")


def is_upload(file_name: str) -> bool:
    """Return whether a path relative to the upload folder is a top-level CSV file."""
    return file_name.endswith(SUFFIX) and "/" not in file_name


@dataclass(frozen=True)
class CsvFile:
    """A CSV header and its records, held as ``line_text`` with an optional ``line_id``.

    In multiline mode, ``fault`` flags records that have an unclosed quote or exceed the size limit.
    Such a record may span the rest of the file, so it is chunked into rows sharing a ``record_id``
    (its first line number). Joining the chunks with line feeds in ``piece_no`` order restores it.
    """

    name: str
    header: str
    lines: DataFrame

    @property
    def columns(self) -> list[str]:
        if not self.header:
            raise ValueError(f"{self.name} has no header")
        return next(csv.reader([self.header]))

    def split(self) -> DataFrame:
        """Return the valid, non-empty lines with the ``fields`` array that ``value`` reads."""
        line = col("line_text")
        valid_df = self.lines.where((line != "") & self._is_sound)
        return valid_df.withColumn("fields", split_fields(line))

    def value(self, column: str, null_values: Sequence[str] = ()) -> Column:
        """Return a column's string value. Raise ``ValueError`` if it is not in the header."""
        if column not in self.columns:
            raise ValueError(f"{self.name} has no column {column!r}")
        return get_field_value(col("fields"), self.columns.index(column), null_values)

    def as_text(self) -> DataFrame:
        """Return all columns as strings, preserving values like ``007`` and country code ``NA``."""
        return self.split().select(
            *(self.value(name).alias(name) for name in self.columns)
        )

    def as_typed(
        self, schema: Mapping[str, str], null_values: Sequence[str] = MISSING_TOKENS
    ) -> DataFrame:
        """Return the ``schema`` columns cast to their declared types. Failed casts become null."""
        typed_columns = (
            parse(self.value(name, null_values), dtype).alias(name)
            for name, dtype in schema.items()
        )
        return self.split().select(*typed_columns)

    def rejected(self) -> DataFrame:
        """Return the invalid lines unchanged, with their file name and rejection reason."""
        line = col("line_text")
        reason = coalesce(self._fault, rejection_reason(line))
        return self.lines.where(~self._is_sound).select(
            *(["line_id"] if "line_id" in self.lines.columns else []),
            lit(self.name).alias("file_name"),
            reason.alias("reason"),
            line,
            *(name for name in _PIECE_COLUMNS if name in self.lines.columns),
        )

    @property
    def _fault(self) -> Column:
        return col("fault") if "fault" in self.lines.columns else lit(None)

    @property
    def _is_sound(self) -> Column:
        return (
            is_valid_csv_line(col("line_text"), len(self.columns))
            & self._fault.isNull()
        )


def rejection_reason(line: Column) -> Column:
    """Return the rejection reason for a line that failed validation against its header."""
    return when(is_valid_csv_line(line), "too_many_fields").otherwise("broken_quoting")


def list_upload_files(spark: SparkSession, folder: str) -> list[str]:
    """List the top-level CSV files in ``folder``. Raise ``FileNotFoundError`` if it is missing."""
    fs = HadoopFileSystem(spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(folder)
    return [name for name in fs.names(folder) if is_upload(name)]


def open_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    numbered: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> CsvFile:
    """Open a CSV file for parallel reading.

    For large exports, ``path`` may be a folder of part files, ordered by name and split on record
    boundaries. Only the first part contains the header.

    Each line is one record unless ``multi_line`` allows line breaks in quoted fields. An improperly
    closed quote invalidates only its own record, which ends before the next line that has the
    header's field count or opens a quoted field. With ``numbered``, ``line_id`` numbers the lines
    after the header from 1. Either option requires a shuffle of the file.

    Two stray quotes can merge all lines between them into one record, so multiline records larger
    than ``max_record_bytes`` are rejected as ``record_too_long`` without being assembled.
    """
    fs = HadoopFileSystem(spark, path)
    part_paths = [path]
    if fs.is_folder(path):
        part_paths = [
            f"{path}/{name}" for name in fs.names(path) if not is_hidden(name)
        ]
    if not part_paths:
        raise ValueError(f"{path} is an empty folder")

    name = path.rpartition("/")[2]
    header = fs.first_line(part_paths[0])
    if multi_line or numbered:
        lines = _read_numbered_lines(
            spark, path, part_paths, "\n" if multi_line else None
        )
        num_columns = len(next(csv.reader([header or ""])))
        records_df = (
            _assemble_multiline_records(lines, num_columns, max_record_bytes)
            if multi_line
            else lines.rows()
        )
        output_columns = [
            *["line_id"] * numbered,
            "line_text",
            *["fault", *_PIECE_COLUMNS] * multi_line,
        ]
        return CsvFile(
            name, header, records_df.where(col("line_id") > 0).select(*output_columns)
        )
    return CsvFile(name, header, read_lines_without_header(spark, part_paths))


def _read_numbered_lines(
    spark: SparkSession, path: str, part_paths: Sequence[str], separator: str | None
) -> Timelines:
    """Read all lines in file order and assign a zero-based ``line_id``."""
    # Row numbers depend on the input splits, so materialize them before anything relies on them.
    positioned_df = read_lines_with_position(spark, part_paths, separator).withColumn(
        "file", lit(path)
    )
    lines = Timelines.of(materialize(positioned_df), "file", ["piece", "split", "row"])
    return lines.total_before("line_id", lit(1))


def _assemble_multiline_records(
    lines: Timelines, num_columns: int, max_bytes: int
) -> DataFrame:
    """Assemble lines into records, like a sequential parser that resets after a malformed record.

    A valid multiline record spans from a line that opens a quoted field to the next line that
    cannot be inside that field, provided that line closes it. A line that ends one record cannot
    start another, so only every other span in a chain is a record. Unterminated and oversized
    records are assembled in chunks so that no task collects the rest of the file.
    """
    line_id = col("line_id")
    text = regexp_replace("line_text", r"\r\z", "")
    continuation_text = concat(lit('"'), text)
    flagged_lines = lines.total_before(
        "offset", octet_length("line_text") + 1
    ).with_columns(
        {
            "opens": has_unclosed_quote(text),
            "closes": is_valid_csv_line(continuation_text),
            "is_edge": ~has_unclosed_quote(continuation_text),
            "is_full": (text != "")
            & is_valid_csv_line(text, num_columns)
            & (size(split_fields(text)) == num_columns),
        }
    )
    # A boundary ("edge") line cannot be inside a quoted field. The latest one sets the parse state.
    boundary = when(col("is_edge"), struct("line_id", "offset", "opens"))
    flagged_lines = flagged_lines.previous("edge", boundary).previous(
        "full", when(col("is_full"), line_id)
    )
    flagged_lines = flagged_lines.stored()
    is_span = coalesce(col("edge.opens") & col("closes"), lit(False))
    boundaries = flagged_lines.where(col("is_edge")).total_before("place", lit(1))
    boundaries = boundaries.previous("chain", when(~is_span, col("place")))
    ends_record = is_span & ((col("place") - col("chain")) % 2 == 1)
    record_bytes = col("offset") + octet_length(text) - col("edge.offset")
    boundaries = boundaries.with_columns(
        {"ends_record": ends_record, "size": when(ends_record, record_bytes)}
    )
    boundaries = boundaries.following("next", struct("ends_record", "size")).rows()
    starts_record = coalesce("next.ends_record", lit(False))
    boundary_flags_df = boundaries.select(
        line_id.alias("edge_id"),
        when(col("ends_record"), col("edge.line_id")).alias("closed"),
        starts_record.alias("starts_record"),
        coalesce("size", "next.size").alias("record_bytes"),
        (col("opens") & ~col("ends_record") & ~starts_record).alias("stays_open"),
    )

    boundary_id = when(col("is_edge"), line_id).otherwise(col("edge.line_id"))
    lines_df = salted_join(
        flagged_lines.rows().withColumn("edge_id", boundary_id),
        materialize(boundary_flags_df),
        "edge_id",
    )
    boundary_id = col("edge_id")
    is_continuation = ~col("is_full") & (coalesce("full", lit(-1)) < boundary_id)
    is_unterminated = coalesce(col("stays_open") & is_continuation, lit(False))
    is_last_line = col("is_edge") & col("closed").isNotNull()
    record_id = (
        when(is_last_line, col("closed"))
        .when(col("starts_record") | is_unterminated, boundary_id)
        .otherwise(line_id)
    )
    is_too_long = (is_last_line | col("starts_record")) & (
        col("record_bytes") > max_bytes
    )
    error_reason = when(is_unterminated, "broken_quoting").when(
        is_too_long, "record_too_long"
    )
    is_chunked = error_reason.isNotNull()
    chunk_number = (
        when(is_chunked, floor((line_id - record_id) / _LINES_PER_CHUNK)).otherwise(0)
        + 1
    )
    sorted_lines = sort_array(collect_list(struct("line_id", "line_text")))
    joined_text = array_join(sorted_lines["line_text"], "\n")
    # Keep a chunk's trailing carriage return if it may be part of the record's content.
    trimmed_text = regexp_replace(joined_text, r"\r\z", "")
    record_text = when(bool_and(is_chunked & ~is_last_line), joined_text).otherwise(
        trimmed_text
    )
    records = lines_df.groupBy(
        record_id.alias("record_id"), chunk_number.alias("piece_no")
    )
    records = records.agg(
        record_text.alias("line_text"), F.max(error_reason).alias("fault")
    )
    return records.withColumn("line_id", col("record_id"))


def reassemble_rejected_records(rejected_df: DataFrame) -> DataFrame:
    """Reassemble rejected records from their chunks. Each record must fit in a single row."""
    sorted_chunks = sort_array(collect_list(struct("piece_no", "line_text")))
    records = rejected_df.groupBy("file_name", "record_id", "reason")
    return records.agg(
        array_join(sorted_chunks["line_text"], "\n").alias("record_text")
    )


def read_upload_headers(store: Store) -> DataFrame:
    """Return the ``file_name`` and ``columns`` of each CSV file in an upload stored as tables."""
    name = col("file_name")
    fields = split_fields(col("header_text"))
    uploads_df = store.read("csv_files").where(
        name.endswith(SUFFIX) & ~name.contains("/")
    )
    return uploads_df.select(
        name, transform(fields, lambda field: unquote_field(field)).alias("columns")
    )


def read_upload_lines(store: Store) -> DataFrame:
    """Return the non-empty lines of all files in ``read_upload_headers``, with parsed ``fields``.

    ``fields`` is null for invalid lines. Lines are joined to their headers, so a single scan
    handles any number of files.
    """
    line = col("line_text")
    fields = split_fields(col("line_text"))
    column_counts_df = read_upload_headers(store).select(
        "file_name", size("columns").alias("width")
    )
    lines_df = salted_join(
        store.read("csv_lines").where(line != ""),
        column_counts_df,
        "file_name",
        "inner",
    )
    parsed_df = lines_df.withColumn("fields", when(is_valid_csv_line(line), fields))
    return parsed_df.withColumn(
        "fields", when(size("fields") <= col("width"), col("fields"))
    )


def find_stored_upload(
    store: Store, table: str, lines_df: DataFrame | None = None
) -> CsvFile | None:
    """Return a table's CSV file from ``csv_files`` and ``csv_lines``, or ``None`` if missing.

    ``lines_df`` overrides the ``csv_lines`` table and may be a streaming DataFrame.
    """
    name = f"{table}{SUFFIX}"
    matches_file = col("file_name") == name
    file_row = store.read("csv_files").where(matches_file).first()
    lines_df = store.read("csv_lines") if lines_df is None else lines_df
    file_lines_df = lines_df.where(matches_file).select("line_id", "line_text")
    return file_row and CsvFile(name, file_row.header_text, file_lines_df)


def get_stored_upload(
    store: Store, table: str, lines_df: DataFrame | None = None
) -> CsvFile:
    """Like ``find_stored_upload``, but raise ``FileNotFoundError`` if the file is missing."""
    file = find_stored_upload(store, table, lines_df)
    if not file:
        raise FileNotFoundError(f"The upload has no file {table}{SUFFIX}")
    return file
