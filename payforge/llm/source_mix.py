"""Mixing sources to target weights by weighted sampling without replacement.

Sources share a budget of words by weight, each up to a number of epochs over
its own documents.  A source first takes its complete epochs.  For the rest,
every document draws an exponential key scaled by its quality weight (the
Efraimidis-Spirakis scheme), and documents are taken in the order of their keys
until their summed sizes reach the rest of the target.

The sum over a source's ordered documents is built from sums per key range, so
a source of any size is never sorted as a whole: only the range in which the
target is reached is ordered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payforge.llm.corpus import read_table
from payforge.operators.joins import materialize

#: Key ranges per source: the largest ordered piece is about this fraction of a source.
KEY_RANGES = 4096


@dataclass(frozen=True)
class MixPlan:
    """`budget` is the mix's size as a multiple of all documents' size; weights repeat over the sources."""

    weights: tuple[float, ...] = (3, 1, 2)
    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 17


def word_count(text: str) -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def quality_weight(text: str, size: Column) -> Column:
    """From 1 for plain text towards 0 as markup and filler symbols outnumber the words."""
    symbols = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[#*$%&|<>]"))
    return F.greatest(size, F.lit(1)) / (F.greatest(size, F.lit(1)) + symbols)


def source_targets(totals: dict[str | None, int], plan: MixPlan) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, take the weights in turn.  Targets
    are in proportion to the weights but for those that would exceed
    `max_epochs` times their source, which stop there.
    """
    order = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    weight = {s: plan.weights[k % len(plan.weights)] for k, s in enumerate(order)}
    left, targets, open_ = plan.budget * sum(totals.values()), {}, list(order)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] >= plan.max_epochs * totals[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_}
        for s in full:
            targets[s] = float(plan.max_epochs * totals[s])
            left -= targets[s]
            open_.remove(s)
    return targets


def with_keys(documents: DataFrame, plan: MixPlan, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`documents` with size, _key (the exponential draw, by the row's `key` column) and _range added."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(plan.seed), F.col(key)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return (
        documents.withColumn("size", word_count(text))
        .withColumn("_key", -F.log(draw) / quality_weight(text, F.col("size")))
        .withColumn("_range", F.floor((1 - F.exp(-F.col("_key"))) * KEY_RANGES))
    )


def source_cuts(keyed: DataFrame, plan: MixPlan, key: str = "doc_id") -> DataFrame:
    """A row per source: its size and target, complete epochs, and the last (key, id) of the part epoch, if any.

    `keyed` is read twice.  One total per source goes through the driver.
    """
    spark = keyed.sparkSession
    totals = {r["source"]: r["total"] for r in keyed.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    rows = []
    for source, target in source_targets(totals, plan).items():
        epochs = int(target // totals[source]) if totals[source] else 0
        rows.append((source, totals[source], target, epochs, target - epochs * totals[source]))
    sources = spark.createDataFrame(rows, "source string, source_size long, target double, epochs int, rest double")

    by_range = keyed.groupBy("source", "_range").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("_range")) - F.col("words")
    reached = (
        by_range.withColumn("before", before)
        .withColumnRenamed("source", "s")
        .join(F.broadcast(sources), F.col("s").eqNullSafe(F.col("source")))
        .filter("before <= rest and rest < before + words")
        .select("s", "_range", (F.col("rest") - F.col("before")).alias("rest"))
    )
    ordered = Window.partitionBy("source").orderBy("_key", key, "size").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        keyed.select("source", "_range", "_key", key, "size")
        .join(F.broadcast(reached.withColumnRenamed("_range", "r")), F.col("source").eqNullSafe(F.col("s")) & (F.col("_range") == F.col("r")))
        .withColumn("sum", F.sum("size").over(ordered))
        .filter("2 * sum - size < 2 * rest")  # a document counts if its middle lies before the target
        .groupBy("source")
        .agg(F.max(F.struct("_key", F.col(key).alias("id"))).alias("last"))
        .withColumnRenamed("source", "s")
    )
    ranges = reached.select(F.col("s").alias("t"), F.col("_range").alias("cut_range"))
    return (
        sources.join(ranges, F.col("source").eqNullSafe(F.col("t")), "left")
        .join(last, F.col("source").eqNullSafe(F.col("s")), "left")
        .select(F.col("source").alias("cut_source"), "source_size", "target", "epochs", "cut_range", "last")
    )


def with_copies(keyed: DataFrame, cuts: DataFrame, key: str = "doc_id") -> DataFrame:
    """`keyed` with source_size, target and copies (how often the mix takes the document) added."""
    part = (F.col("_range") < F.col("cut_range")) | (
        (F.col("_range") == F.col("cut_range")) & (F.struct("_key", F.col(key).alias("id")) <= F.col("last"))
    )
    return (
        keyed.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .withColumn("copies", F.col("epochs") + F.coalesce(part, F.lit(False)).cast("int"))
        .drop("cut_source", "cut_range", "last", "epochs")
    )


def mix(documents: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of `documents`.

    `documents` has doc_id, text and source.  Null and empty texts hold no
    words; they come with the complete epochs of their source.  Rows that
    repeat a doc_id are taken together.  Reruns give the same mix.
    """
    columns = documents.columns
    source = documents.select("doc_id", "source", "text")
    cuts = materialize(source_cuts(materialize(with_keys(source, plan).drop("text")), plan))
    own = {c: f"_own_{k}" for k, c in enumerate(columns) if c not in ("doc_id", "source", "text")}
    taken = with_copies(with_keys(documents.withColumnsRenamed(own), plan), cuts)
    repeated = taken.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*[F.col(own.get(c, c)).alias(c) for c in columns])


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its size, its source's size and target, and the words that the mix takes from it."""
    plan = MixPlan()
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    keyed = materialize(with_keys(documents, plan).drop("text"))
    taken = with_copies(keyed, materialize(source_cuts(keyed, plan)))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )
