"""Report outputs: the stored latest report and the CSV download.

Reports are kept in a Parquet folder partitioned by ``report_id``; writing a
report replaces only its own partition, so reruns for one hour leave every
other hour in place, and the newest report is read back by partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from storepulse.plans.uptime import REPORT_COLUMNS, REPORT_CSV_HEADER, tag_report
from storepulse.functions.timewindows import report_id
from storepulse.sources.loads import replace_partition, table_exists
from storepulse.session import shared_dir


class NoReportError(RuntimeError):
    """Raised when the latest report is requested before any report was stored."""


def store_report(report: DataFrame, as_of: datetime | str, path: str) -> None:
    """Store a report under the report_id of ``as_of``, replacing only that id."""
    tagged = tag_report(report, as_of)
    replace_partition(tagged.drop("report_id"), path, "report_id", report_id(as_of))


def _store_partitions(rows: DataFrame, path: str, column: str, values: list | None) -> None:
    """Store rows by ``column``, replacing only the partitions they have, and all those of ``values``.

    Rows are first clustered by the column, so that a partition takes few files; one
    with very many rows is split over several tasks.
    """
    if values is not None:
        # Read twice below: to write the rows, and to see which values have none.
        shared_dir(rows.sparkSession)
        rows = rows.checkpoint()
    (
        rows.hint("rebalance", F.col(column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    if values is not None:
        found = {str(r[0]) for r in rows.select(column).distinct().collect()}
        for value in sorted({str(v) for v in values} - found):
            replace_partition(rows.limit(0).drop(column), path, column, value)


def store_tagged(reports: DataFrame, path: str, report_ids: list[str] | None = None) -> None:
    """Store rows that already carry report_id, one partition per id, replacing only those ids.

    ``report_ids`` names the ids that were computed: one without rows loses its old ones.
    """
    _store_partitions(reports, path, "report_id", report_ids)


def store_by_date(history: DataFrame, path: str, dates: list[str] | None = None) -> None:
    """Store daily rows partitioned by date_utc, replacing only the dates present in ``history``.

    ``dates`` (``YYYY-MM-DD``) names the dates that were computed: one without rows loses its old ones.
    """
    _store_partitions(history, path, "date_utc", dates)


def latest_report(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the stored report with the greatest report_id, with report_id.

    Raises :class:`NoReportError` when nothing has been stored.
    """
    if not table_exists(spark, path):
        raise NoReportError(f"no report has been stored at {path}")
    stored = spark.read.parquet(path)
    newest = stored.agg(F.max("report_id").alias("m")).first()["m"]
    if newest is None:
        raise NoReportError(f"no report has been stored at {path}")
    return stored.where(F.col("report_id") == F.lit(newest)).select("report_id", *REPORT_COLUMNS)


def number_rows(ordered: DataFrame, column: str = "row_no", start: int = 1) -> DataFrame:
    """Number the rows of an ordered DataFrame ``start, start+1, ...`` without gaps.

    The rows are checkpointed (so partitions and ids are fixed), each
    partition's row count is taken, and a running sum over that small
    per-partition table, broadcast back, gives every partition its offset.
    No step puts all rows into one partition.
    """
    shared_dir(ordered.sparkSession)
    d = (
        ordered.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = d.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = d.join(F.broadcast(offsets), "_pid").withColumn(
        column, (F.col("_before") + F.col("_mid") - F.col("_first") + F.lit(start)).cast("long")
    )
    return numbered.drop("_pid", "_mid", "_first", "_before")


def report_csv_lines(report: DataFrame) -> DataFrame:
    """The CSV download of a report as (line_no, line): header first, then stores ascending."""
    spark = report.sparkSession
    text = F.concat_ws(",", *[F.col(c).cast("string") for c in REPORT_COLUMNS])
    body = number_rows(report.orderBy("store_id").select(text.alias("line")), "line_no", start=2)
    header = spark.createDataFrame([(1, ",".join(REPORT_CSV_HEADER))], "line_no long, line string")
    return header.unionByName(body.select("line_no", "line"))


def write_report_csv(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write numbered CSV lines as text, in line order; one file when ``single_file``."""
    ordered = lines.orderBy("line_no")
    if single_file:
        ordered = ordered.coalesce(1)
    ordered.select("line").write.mode("overwrite").text(path)


def export_report_csv(report: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write the report as headed CSV at ``path`` and return its lines with numbers."""
    lines = report_csv_lines(report)
    write_report_csv(lines, path, single_file)
    return lines.orderBy("line_no")
