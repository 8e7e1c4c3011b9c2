"""Exact row numbering without a single-partition window.

A plain ``row_number()`` over an unpartitioned window moves every row into one
task, and one partitioned by a hot key does the same for that key. Here rows are
range-partitioned on the full sort key, so a group larger than a partition is
split across several partitions. Each partition numbers its own rows, and a
small table of per-partition counts supplies the offsets. The numbered rows are
checkpointed to the shared checkpoint folder so that partition ids and positions
stay fixed if tasks are retried or partitions recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.common import spread
from basketlens.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits

_SEGMENT = "_segment"


def _segment() -> Column:
    """The number of the row that begins a row's (partition, group) segment.

    It names the segment by one value that is never NULL. Joined by its groups, which may be NULL, the
    rows would be dealt out anew to one task per core.
    """
    return F.col("_rid") - F.col("_seg_pos") + 1


def _sort_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _positioned(df: DataFrame, keys: Sequence[str | Column], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [_sort_col(k) for k in keys]
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    rid = F.monotonically_increasing_id()
    ranged = ranged.withColumn("_rid", rid)
    ranged = ranged.checkpoint(eager=True)
    return (ranged.withColumn("_pid", F.shiftright("_rid", _LOCAL_BITS))
            .withColumn("_local", F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Add a 1..n column numbering all rows in the given order.

    ``order`` should be a total order (add a unique key as the last column) for a
    reproducible result. The offsets table has one row per partition, so its
    broadcast stays small however large the input grows.
    """
    positioned = _positioned(df, order, partitions)
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = positioned.join(F.broadcast(offsets), "_pid")
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint"))
            .drop("_rid", "_pid", "_local", "_offset"))


def number_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                         name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ordinal of each row within its group, in the given order.

    Equivalent to ``row_number()`` over ``partitionBy(groups).orderBy(order)``,
    but a group holding a third of all rows is numbered by many tasks: each
    (partition, group) segment is numbered locally and shifted by the sizes of
    the same group's segments in earlier partitions. NULL group values form one
    group, as in a window.
    """
    positioned = _positioned(df, [*groups, *order], partitions)
    segment = Window.partitionBy("_pid", *groups).orderBy("_rid")
    local = (spread(positioned, "_pid", *groups).withColumn("_seg_pos", F.row_number().over(segment))
             .withColumn(_SEGMENT, _segment()))
    sizes = local.groupBy("_pid", *groups).agg(F.max("_seg_pos").alias("_seg_n"), F.min(_SEGMENT).alias(_SEGMENT))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_SEGMENT, F.coalesce(F.sum("_seg_n").over(earlier), F.lit(0)).alias("_offset"))
    joined = spread(local, _SEGMENT).join(offsets, _SEGMENT)
    return joined.select(
        *df.columns, (F.col("_offset") + F.col("_seg_pos")).cast("bigint").alias(name))


def scan_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                       counts: Sequence[str] = (), max_before: dict[str, str] | None = None,
                       previous: dict[str, str] | None = None, partitions: int | None = None) -> DataFrame:
    """Running values within each group, in the given order, without a per-group window.

    counts:      names of columns to add holding the 1-based position in the group
    max_before:  {new column: source column} the greatest source value of the earlier
                 rows of the group (NULL for the first row)
    previous:    {new column: source column} the source value of the row just before
                 (NULL for the first row)

    Like number_within_groups, rows are range-partitioned on the full sort key and
    checkpointed; each (partition, group) segment is scanned by its own window and
    completed with the values carried from the group's segments in earlier
    partitions, which come from a table with one row per segment.
    """
    max_before = max_before or {}
    previous = previous or {}
    positioned = _positioned(df, [*groups, *order], partitions)
    seg = Window.partitionBy("_pid", *groups).orderBy("_rid")
    earlier_rows = seg.rowsBetween(Window.unboundedPreceding, -1)
    local = (spread(positioned, "_pid", *groups).withColumn("_seg_pos", F.row_number().over(seg))
             .withColumn(_SEGMENT, _segment()))
    for out, src in max_before.items():
        local = local.withColumn(f"_mx_{out}", F.max(src).over(earlier_rows))
    for out, src in previous.items():
        local = local.withColumn(f"_pv_{out}", F.lag(src).over(seg))
    summary = local.groupBy("_pid", *groups).agg(
        F.max("_seg_pos").alias("_seg_n"), F.min(_SEGMENT).alias(_SEGMENT),
        *[F.max(src).alias(f"_smx_{out}") for out, src in max_before.items()],
        *[F.max_by(src, "_rid").alias(f"_slast_{out}") for out, src in previous.items()])
    by_pid = Window.partitionBy(*groups).orderBy("_pid")
    before = by_pid.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        _SEGMENT, F.coalesce(F.sum("_seg_n").over(before), F.lit(0)).alias("_offset"),
        *[F.max(f"_smx_{out}").over(before).alias(f"_cmx_{out}") for out in max_before],
        *[F.lag(f"_slast_{out}").over(by_pid).alias(f"_clast_{out}") for out in previous])
    joined = spread(local, _SEGMENT).join(carried, _SEGMENT)
    added = [(F.col("_offset") + F.col("_seg_pos")).cast("bigint").alias(name) for name in counts]
    added += [F.greatest(F.col(f"_mx_{out}"), F.col(f"_cmx_{out}")).alias(out) for out in max_before]
    added += [F.when(F.col("_seg_pos") == 1, F.col(f"_clast_{out}")).otherwise(F.col(f"_pv_{out}"))
              .alias(out) for out in previous]
    return joined.select(*df.columns, *added)
