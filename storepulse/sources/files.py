"""File readers for batches that arrive as CSV, and for exported document collections."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T


# Each exported file is read by one task, since a text may hold line breaks.
ROWS_PER_FILE = 1_000_000

# Quotes inside a text are doubled and backslashes are plain characters.
EXACT_CSV = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_exact_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write headed CSV files that :func:`exact_csv_reader` reads back unchanged.

    Null is an empty field and empty text is ``""``.  A file ends after ``rows_per_file``
    rows (0: never), so a large table is read back by many tasks.
    """
    df.write.mode("overwrite").options(**EXACT_CSV, maxRecordsPerFile=rows_per_file).csv(path)


def exact_csv_reader(spark: SparkSession) -> DataFrameReader:
    """A reader of headed CSV that keeps every text as it was, and empty text apart from null."""
    # The reader puts this mark where a field is empty and unquoted; being new each time, it equals no text.
    return spark.read.options(**EXACT_CSV, multiLine=True, nullValue=uuid.uuid4().hex)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    header: bool = True,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Read a headed CSV file or folder, with a declared schema or inferred types.

    Declared schemas are the production path: inference reads the data an
    extra time and can disagree between files.  Spaces inside values are
    kept either way.
    """
    reader = (
        spark.read.option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Read an exported document collection (JSON lines or Parquet) with its declared fields.

    Fields a document lacks come back null; fields outside the schema are
    dropped, as the document rules drop unknown fields.
    """
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError("fmt must be 'json' or 'parquet'")
