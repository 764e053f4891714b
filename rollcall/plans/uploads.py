"""Profile a CSV upload before loading it: schema inference, rejected lines and cast failures.

The entry points read an upload stored in the ``csv_files`` and ``csv_lines`` tables, whose line ids
trace each issue back to its source line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from rollcall.functions.casts import parse
from rollcall.functions.csv_text import unquote_field
from rollcall.operators.keys import union_all
from rollcall.plans.staging import EVENTS, MODELS, Model
from rollcall.session import create_small_dataframe
from rollcall.sources.csv_files import (
    MISSING_TOKENS,
    CsvFile,
    find_stored_upload,
    read_upload_headers,
    read_upload_lines,
    get_stored_upload,
    rejection_reason,
)
from rollcall.sources.store import Store

_UNCONVERTIBLE_SCHEMA = "line_id bigint, column_name string, file_name string, target_type string, raw_value string"


def infer_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer each column's narrowest type (bigint, double or string) from all of its values.

    ``files`` has ``file_name`` and ``columns``, and ``lines`` has ``file_name`` and ``fields``.
    Missing values widen an integer column to double, as in data frames without nullable integers.
    """
    value = unquote_field(col("field"), MISSING_TOKENS)
    column_key = ["file_name", "position"]
    cells = lines.select("file_name", posexplode("fields").alias("position", "field"))
    column_stats = cells.groupBy(*column_key).agg(
        count("*").alias("cells"),
        count(value).alias("value_count"),
        *(count(parse(value, dtype)).alias(dtype) for dtype in ("bigint", "double")),
    )
    # Short lines lack trailing fields, but all have a first field, so the maximum is the row count.
    row_count = F.max("cells").over(Window.partitionBy("file_name"))
    value_count = col("value_count")
    inferred_type = (
        when(row_count == 0, "string")
        .when(col("bigint") == row_count, "bigint")
        .when(col("double") == value_count, "double")
        .otherwise("string")
    )
    columns = files.select(
        "file_name", posexplode("columns").alias("position", "column_name")
    )
    return (
        columns.join(column_stats, column_key, "left")
        .fillna(0)
        .select(
            "file_name",
            "column_name",
            inferred_type.alias("inferred_type"),
            value_count,
            (row_count - value_count).alias("missing_count"),
        )
    )


def with_inferred_types(file: CsvFile) -> DataFrame:
    """Read a file using the types from ``infer_types``. An id like ``007`` becomes the number 7."""
    schema = "file_name string, columns array<string>"
    header = create_small_dataframe(
        file.lines.sparkSession, [(file.name, file.columns)], schema
    )
    types_df = infer_types(header, file.split().withColumn("file_name", lit(file.name)))
    column_types = dict(types_df.select("column_name", "inferred_type").collect())
    return file.as_typed({name: column_types[name] for name in file.columns})


def unconvertible_values(file: CsvFile, model: Model) -> DataFrame:
    """Return the values that would fail to cast and become null in staging, by line and column."""
    failure_exprs = [
        when(
            file.value(raw_name).isNotNull()
            & parse(file.value(raw_name), dtype).isNull(),
            struct(
                lit(raw_name).alias("column_name"),
                lit(file.name).alias("file_name"),
                lit(dtype.removesuffix("_ntz")).alias("target_type"),
                file.value(raw_name).alias("raw_value"),
            ),
        )
        for raw_name, _, dtype in model.columns
        if dtype != "string"
    ]
    results = file.split().select("line_id", inline(array(*failure_exprs)))
    return results.where(col("column_name").isNotNull())


def csv_read_events_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded events with an explicit schema, treating tokens such as ``NA`` as null."""
    file = get_stored_upload(Store(spark, data_dir), EVENTS.source)
    columns = [*EVENTS.columns[:2], ("title", "title", "string"), *EVENTS.columns[2:]]
    typed_df = file.as_typed({raw_name: dtype for raw_name, _, dtype in columns})
    return typed_df.toDF(*(staged_name for _, staged_name, _ in columns))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and missing value count for each column of each uploaded file."""
    store = Store(spark, data_dir)
    return infer_types(read_upload_headers(store), read_upload_lines(store))


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine malformed lines with a rejection reason, so that none are silently dropped."""
    rejected = read_upload_lines(Store(spark, data_dir)).where(col("fields").isNull())
    reason = rejection_reason(col("line_text")).alias("reason")
    quarantine_df = rejected.select("line_id", "file_name", reason, "line_text")
    return Store(spark, target).save("rejected_lines", quarantine_df)


def check_castable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded values that cannot be cast to their staging type."""
    store = Store(spark, data_dir)
    files = [(find_stored_upload(store, model.source), model) for model in MODELS]
    failures = [unconvertible_values(file, model) for file, model in files if file]
    return union_all(
        failures or [create_small_dataframe(spark, [], _UNCONVERTIBLE_SCHEMA)]
    )
