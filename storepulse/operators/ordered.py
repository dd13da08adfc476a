"""Ordered scans per key that stay balanced when one key holds much of the data.

Spark's window functions put every row of a partition key into one task.  A
store, student or city that owns a third of the rows would then be processed
by a single task.  These operators split such *hot* keys into contiguous
ranges of their order column, scan each range with ordinary windows, and
stitch the ranges together with a small second pass over one summary row per
range.  Ordinary keys keep one range and pay only for a cheap count.

The number of summary rows is at most ``rows / rows_per_split``, so the
stitching pass is small whatever the skew.  A range can only be split where
order values differ: rows sharing one order value stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Longest range of one key that is scanned in one go.
DEFAULT_ROWS_PER_SPLIT = 250_000
# Rows one task handles comfortably in a window scan: about 500 bytes each.
ROWS_PER_TASK = 500_000
# Inputs that need fewer tasks than this are left to the session's settings.
FEW_TASKS = 8

SPLIT = "_split"
HOT = "_hot"


def spread(df: DataFrame, *keys: str, sized_by: DataFrame | None = None) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as its rows need.

    Before grouping by keys that hardly repeat, this bounds what a task holds: the scan's
    tasks no longer collect groups, and those after the shuffle grow in number, not in size.
    The rows of ``sized_by`` are counted instead when ``df`` itself is costly to count.
    """
    tasks = -(-(df if sized_by is None else sized_by).count() // ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks >= FEW_TASKS else df


def split_hot_keys(
    df: DataFrame,
    keys: list[str],
    split_on: Column | str,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
) -> DataFrame:
    """Add ``_split`` (range number within the key) and ``_hot`` to ``df``.

    Keys with more than ``rows_per_split`` rows are cut at quantiles of the
    numeric ``split_on`` value, so the ranges hold about equally many rows
    however the values are spread; other keys get range 0.  The counts come
    from one partial aggregate, and only hot keys are joined back.

    The cuts are broadcast: a join by key would bring all ranges of a hot key
    into one task, where the scans would leave them.  Large inputs are dealt
    by range to as many tasks as their number of rows needs.
    """
    if SPLIT in df.columns and HOT in df.columns:
        # Already split by an earlier scan over the same keys: reuse it, so
        # the statistics are not recomputed and the partitioning carries over.
        return df
    o = F.col(split_on) if isinstance(split_on, str) else split_on
    base = df.withColumn("_o", o.cast("double"))
    counts = base.groupBy(*keys).agg(F.count("*").alias("_n"))
    most, rows = counts.agg(F.max("_n"), F.sum("_n")).first()
    tasks = -(-(rows or 0) // ROWS_PER_TASK)
    if (most or 0) <= rows_per_split:
        whole = df.withColumn(SPLIT, F.lit(0).cast("long")).withColumn(HOT, F.lit(False))
        return whole.repartition(tasks, *keys) if tasks >= FEW_TASKS else whole
    hot = counts.where(F.col("_n") > rows_per_split)
    parts = -(-most // rows_per_split)
    grid = [i / parts for i in range(1, parts)]
    cuts = (
        base.join(F.broadcast(hot.select(*keys)), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.percentile_approx("_o", grid, max(10_000, 20 * parts)).alias("_cuts"))
    )
    joined = base.join(F.broadcast(cuts), keys, "left")
    split = F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col("_o"))), F.lit(0))
    ranged = (
        joined.withColumn(SPLIT, F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(split).cast("long"))
        .withColumn(HOT, F.col("_cuts").isNotNull())
        .drop("_o", "_cuts")
    )
    return ranged.repartition(tasks, *keys, SPLIT) if tasks >= FEW_TASKS else ranged


def neighbors(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    split_on: Column | str,
    carry: list[str] | None = None,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    keep_split: bool = False,
) -> DataFrame:
    """Add ``_prev`` and ``_next``: the neighbouring rows of each row within its key.

    Both are structs of ``order + carry`` columns, null at the ends of the
    key's sequence.  ``order`` must identify rows uniquely within a key.
    With ``keep_split`` the range columns stay, for a following scan over
    the same keys.
    """
    fields = order + (carry or [])
    d = split_hot_keys(df, keys, split_on, rows_per_split).withColumn("_elem", F.struct(*fields))
    w = Window.partitionBy(*keys, SPLIT).orderBy(*order)
    d = d.withColumn("_prev", F.lag("_elem").over(w)).withColumn("_next", F.lead("_elem").over(w))
    edges = d.where(F.col(HOT)).groupBy(*keys, SPLIT).agg(
        F.min("_elem").alias("_first"), F.max("_elem").alias("_last")
    )
    ws = Window.partitionBy(*keys).orderBy(SPLIT)
    edges = edges.select(
        *keys,
        SPLIT,
        F.lag("_last").over(ws).alias("_prev_edge"),
        F.lead("_first").over(ws).alias("_next_edge"),
    )
    return (
        d.join(F.broadcast(edges), keys + [SPLIT], "left")
        .withColumn("_prev", F.coalesce("_prev", "_prev_edge"))
        .withColumn("_next", F.coalesce("_next", "_next_edge"))
        .drop("_prev_edge", "_next_edge", "_elem", *([] if keep_split else [SPLIT, HOT]))
    )


def carry_last(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    split_on: Column | str,
    inclusive: bool = True,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    prefix: str = "last_",
) -> DataFrame:
    """Add ``last_<v>``: the latest non-null ``v`` of the key at or before each row.

    With ``inclusive=False`` only strictly earlier rows count.  ``order`` must
    identify rows uniquely within a key.
    """
    d = split_hot_keys(df, keys, split_on, rows_per_split)
    upto = 0 if inclusive else -1
    w = Window.partitionBy(*keys, SPLIT).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    for v in values:
        d = d.withColumn(f"_in_{v}", F.last(v, ignorenulls=True).over(w))
    pos = F.struct(*order)
    summary = d.where(F.col(HOT)).groupBy(*keys, SPLIT).agg(
        *[F.max(F.when(F.col(v).isNotNull(), F.struct(pos.alias("p"), F.col(v).alias("v")))).alias(f"_s_{v}") for v in values]
    )
    before = Window.partitionBy(*keys).orderBy(SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys,
        SPLIT,
        *[F.last(F.col(f"_s_{v}.v"), ignorenulls=True).over(before).alias(f"_e_{v}") for v in values],
    )
    d = d.join(F.broadcast(summary), keys + [SPLIT], "left")
    for v in values:
        d = d.withColumn(f"{prefix}{v}", F.coalesce(f"_in_{v}", f"_e_{v}")).drop(f"_in_{v}", f"_e_{v}")
    return d.drop(SPLIT, HOT)
