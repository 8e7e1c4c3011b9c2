"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Every document draws an exponential key, -ln(u) / w, from a hash u of the document and its quality
weight w. A source first gives whole epochs; the rest of its target comes from the documents with
the smallest keys, by a prefix sum over their sizes. The prefix sum has two levels: over bins of the
keys, then over the one bin in which the budget ends. So no task sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.shared import named, word_count
from basketlens.operators.sequence import number_within_groups
from basketlens.session import stored

SOURCE_WEIGHTS = (5, 2, 1)
SHARE = 1.5       # of all words
MAX_EPOCHS = 2.0  # a source's target is at most this many times its own size
BINS = 4096


def quality_weight(text: Column, size: Column) -> Column:
    """From 0.5 to 1: higher the nearer the mean space per word is to that of plain prose, 6.5."""
    mean = F.length(F.coalesce(text, F.lit(""))) / F.greatest(size, F.lit(1))
    return 0.5 + 0.5 * F.exp(-F.abs(mean - 6.5) / 6.5)


def _measured(documents: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """All columns, with the size and the exponential key of each document."""
    text = F.col(text_col)
    draw = (F.shiftrightunsigned(F.xxhash64(F.col(id_col), text, F.lit("mix")), 11) + F.lit(0.5)) / F.lit(float(2**53))
    sized = documents.withColumn("_measure", named(word_count(text), lambda n: F.struct(
        n.alias("size"), (-F.log(draw) / quality_weight(text, n)).alias("key"))))
    key = F.col("_measure.key")
    return sized.select("*", F.col(source_col).alias("_source"), F.col("_measure.size").alias("_size"),
                        key.alias("_key"), F.floor((1 - F.exp(-key)) * BINS).cast("int").alias("_bin"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add ``target`` to a table of _source and source_size, one row per source.

    The weights go to the sources in code point order, null last, and repeat. All targets together
    are ``share`` of all sizes. A target stops at MAX_EPOCHS times its source's size, and the excess
    is shared again by weight, which ends with min(cap, level * weight) at one level for all.
    """
    turn = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.withColumn("_weight", F.get(weight, turn % len(weights))).withColumn(
        "_cap", F.col("source_size") * MAX_EPOCHS)
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("_source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(0, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(everything)
    level = (budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    levels = weighted.withColumn("_level", level).withColumn("_order", F.row_number().over(fill))
    reached = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.struct("_order", "_level"))
    return levels.withColumn("_level", F.min(reached).over(everything)["_level"]).withColumn(
        "target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap")))).select(
        "_source", "source_size", "target")


def _plan(measured: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """For each source its target, its whole epochs, and the key at which the last epoch ends."""
    bins = stored(measured.groupBy("_source", "_bin").agg(F.sum("_size").alias("_size")), "mix-bins")
    sources = source_targets(bins.groupBy("_source").agg(F.sum("_size").alias("source_size")), weights, share)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = stored(sources.withColumn("_epochs", whole.cast("int")).withColumn(
        "_rest", F.col("target") - F.col("_epochs") * F.col("source_size")), "mix-sources")
    renamed = sources.withColumnRenamed("_source", "_of")
    running = Window.partitionBy("_source").orderBy("_bin")
    ends = (bins.withColumn("_until", F.sum("_size").over(running))
            .join(renamed, F.col("_source").eqNullSafe(F.col("_of"))).filter("_until > _rest")
            .groupBy("_source").agg(F.min(F.struct("_bin", F.expr("_until - _size").alias("before"), "_rest")).alias("_end")))
    ends = stored(ends.select(F.col("_source").alias("_of"), F.col("_end._bin").alias("_last"),
                              F.col("_end.before").alias("_before"), F.col("_end._rest").alias("_rest")), "mix-ends")
    by_key = Window.partitionBy("_source").orderBy("_key")
    edge = (measured.join(ends, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_bin") == F.col("_last")))
            .groupBy("_source", "_key", "_before", "_rest").agg(F.sum("_size").alias("_size"), F.count(F.lit(1)).alias("_copies"))
            .withColumn("_room", (F.col("_rest") - F.col("_before") - F.sum("_size").over(by_key) + F.col("_size")) * F.col("_copies"))
            .withColumn("_part", F.least("_copies", F.coalesce(F.ceil(F.try_divide("_room", "_size") + 0.5) - 1, "_copies")))
            .filter("_room > 0 AND _part > 0").groupBy("_source").agg(F.max(F.struct("_key", "_copies", "_part")).alias("_edge")))
    edge = edge.select(F.col("_source").alias("_from"), F.col("_edge._key").alias("_edge"),
                       F.when(F.col("_edge._part") < F.col("_edge._copies"), F.col("_edge._part")).alias("_part"))
    return stored(sources.join(ends.select("_of", "_last"), F.col("_source").eqNullSafe(F.col("_of")), "left")
                  .join(edge, F.col("_source").eqNullSafe(F.col("_from")), "left")
                  .select(F.col("_source").alias("_of"), "source_size", "target", "_epochs", "_last", "_edge", "_part"), "mix-plan")


def _with_epochs(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add how often each document is taken.

    Where a source's last epoch ends among equal documents, these are numbered to take a part of them.
    """
    planned = measured.join(plan, F.col("_source").eqNullSafe(F.col("_of")))
    picked = (F.col("_bin") < F.col("_last")) | ((F.col("_bin") == F.col("_last")) & (F.col("_key") <= F.col("_edge")))
    times = lambda rows, taken: rows.withColumn("_times", F.col("_epochs") + F.coalesce(taken, F.lit(False)).cast("int"))
    if plan.filter("_part IS NOT NULL").isEmpty():
        return times(planned, picked)
    split = F.coalesce((F.col("_key") == F.col("_edge")) & F.col("_part").isNotNull(), F.lit(False))
    copies = number_within_groups(planned.filter(split).withColumn("_spread", F.monotonically_increasing_id()),
                                  ["_source"], ["_spread"], "_number")
    return times(planned.filter(~split), picked).unionByName(
        times(copies, F.col("_number") <= F.col("_part")).drop("_spread", "_number"))


def mixture(documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", *,
            weights: Sequence[float] = SOURCE_WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per document: id, size in words, source_size, target, and taken: the words the mix takes.

    A source's taken words miss its target by half a document at most. Null texts have size 0, a null
    source is a source of its own, and of rows that are equal in id and text some may be taken once more.
    """
    columns = documents.select(id_col, F.col(source_col).alias("_from_source"), text_col)
    small = stored(_measured(columns, id_col, "_from_source", text_col).select(
        F.col(id_col).alias("_id"), "_source", "_size", "_key", "_bin"), "mix-documents")
    return _with_epochs(small, _plan(small, weights, share)).select(
        F.col("_id").alias(id_col), F.col("_size").alias("size"), "source_size", "target",
        (F.col("_size") * F.col("_times")).alias("taken"))


def mix_documents(documents: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", *,
                  weights: Sequence[float] = SOURCE_WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mixture itself: each document as often as it is taken, with its columns as they are."""
    measured = _measured(documents, id_col, source_col, text_col)
    small = stored(measured.select("_source", "_size", "_key", "_bin"), "mix-documents")
    plan = _plan(small, weights, share).drop("source_size", "target")  # documents may have such columns
    return (_with_epochs(measured, plan).filter("_times > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*documents.columns))
