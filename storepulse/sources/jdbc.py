"""Reading a table, or a query's result, from a relational database in parallel.

Columns are named by position, because the source's own column names need
not match ours.  The read is split into ``num_partitions`` ranges of a
numeric column so that executors fetch in parallel; rows whose partition
column is null are read by the first range, so none is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    names: list[str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read ``table_or_query`` (a table name or ``(SELECT ...) alias``) and name columns by position.

    With ``partition_column`` and ``bounds``, the read runs as
    ``num_partitions`` parallel range queries.  With ``schema``, columns are
    cast to its types after renaming.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if bounds is None:
            raise ValueError("bounds are needed for a partitioned read")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    if len(df.columns) != len(names):
        raise ValueError(f"source has {len(df.columns)} columns, {len(names)} names given")
    df = df.toDF(*names)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
