"""Near-duplicate documents: ProbMinHash signatures, banding and exact verification.

A text is a set of five-word shingles, weighted by how often each occurs.  In
a ProbMinHash signature every shingle sends exponential arrivals, at a rate
equal to its weight, to random registers, and each register keeps the shingle
that arrived first; a shingle stops once its next arrival is later than all
that the registers hold.  Two texts agree in a register with the probability
Jaccard similarity of their weighted shingles.  Texts that agree in a band of
registers are compared exactly, by the Jaccard similarity of their shingles.

Exact copies are one node from the start.  In a band's bucket every text is
compared with the one that shares most buckets with others, and only where
that leaves texts in different groups are the pairs across groups compared as
well, less those that differ in too many shingles for sure.  So a large group of copies costs a comparison per copy, and no link
between texts that share a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payforge.llm.components import components
from payforge.llm.corpus import read_table
from payforge.llm.hashing import RangeHashes, mix64, slices, text_bytes, word_ranges
from payforge.operators.joins import SmallTable, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 share one of 20 bands of 5 registers with a chance of 99.96 %.
BANDS, ROWS = 20, 5
REGISTERS = BANDS * ROWS
#: Cells that the shingles of a text are dealt to.  Two texts differ in at least as many shingles as there are
#: cells with an odd number of shingles in one text and an even number in the other.
CELLS = 12 * 64
SLICE_BYTES = 1 << 20


def weighted_shingles(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of the distinct shingles of every row, by row; and a 2-column hash of each row's words.

    A row of fewer words than a shingle has is one shingle.  Rows without words
    have none, and a zero hash.  At most 4096 rows at a time.
    """
    n = len(starts) - 1
    first, last, row = word_ranges(data, starts)
    words = RangeHashes(data).of(first, last)
    counts = np.bincount(row, minlength=n)
    begin = np.cumsum(counts) - counts
    place = (np.arange(len(words)) - begin[row]).astype(np.uint64)
    whole = np.zeros((n, 2), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        for k, salt in enumerate((0x1234567, 0x89ABCDE)):
            whole[filled, k] = np.add.reduceat(mix64(words + mix64(place + np.uint64(salt))), begin[filled])

    h = words[: max(0, len(words) - SHINGLE_WORDS + 1)].copy()
    for k in range(1, SHINGLE_WORDS):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(h)]
    inside = row[: len(h)] == row[SHINGLE_WORDS - 1 :][: len(h)]
    short = filled[counts[filled] < SHINGLE_WORDS]
    rows = np.concatenate((row[: len(h)][inside], short)).astype(np.uint64)
    keys = np.sort((rows << np.uint64(52)) | (mix64(np.concatenate((h[inside], whole[short, 0]))) >> np.uint64(12)))
    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, dtype=np.int64)
    return (
        (keys[at] >> np.uint64(52)).astype(np.int64),
        keys[at] & np.uint64((1 << 52) - 1),
        np.diff(np.append(at, len(keys))),
        whole,
    )


def signatures(row: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """ProbMinHash signatures of `n` rows, as an array of n by REGISTERS shingle hashes."""
    arrival = np.full(n * REGISTERS, np.inf)
    held = np.zeros(n * REGISTERS, dtype=np.uint64)
    rate, time, state = 1 / weight, np.zeros(len(row)), mix64(shingle + np.uint64(1))
    while len(row):
        state = mix64(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(12)) + 0.5) * 2.0**-52) * rate
        register = row * REGISTERS + (mix64(state) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(arrival, register, time)
        won = arrival[register] == time
        held[register[won]] = shingle[won]
        live = time < arrival.reshape(n, REGISTERS).max(axis=1)[row]
        row, shingle, rate, time, state = row[live], shingle[live], rate[live], time[live], state[live]
    return held.reshape(n, REGISTERS)


def _row_slices(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    for i, j in slices(starts, SLICE_BYTES):
        for k in range(i, j, 4096):
            yield k, min(j, k + 4096)


SKETCH = "id long, words_a long, words_b long, bands array<long>, odd array<long>, size long"


def sketches(texts: DataFrame) -> DataFrame:
    """Of each row of `texts` (id, text) that has a word: hash of all words, band hashes, a bit per cell with an odd
    number of shingles, and the number of shingles."""
    number, numbers = pa.int64(), pa.list_(pa.int64())
    schema = pa.schema({"id": number, "words_a": number, "words_b": number, "bands": numbers, "odd": numbers, "size": number})
    band = mix64(np.arange(1, BANDS + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            for i, j in _row_slices(starts):
                row, shingle, count, whole = weighted_shingles(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
                signature = signatures(row, shingle, 1 + np.log(count), j - i)
                bands = np.tile(band, (j - i, 1))
                for k in range(ROWS):
                    bands = mix64(bands ^ signature[:, k::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
                cell = ((shingle >> np.uint64(20)) % np.uint64(CELLS)).astype(np.int64)
                odd = np.bincount(row * CELLS + cell, minlength=(j - i) * CELLS).reshape(j - i, CELLS) % 2 == 1
                full = np.flatnonzero(whole.any(axis=1))
                lists = lambda x: pa.ListArray.from_arrays(
                    pa.array(np.arange(len(full) + 1) * x.shape[1], pa.int32()), pa.array(x[full].ravel().view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(i, j - i).take(pa.array(full)), pa.array(whole[full, 0].view(np.int64)),
                        pa.array(whole[full, 1].view(np.int64)), lists(bands), lists(np.packbits(odd, axis=1).view(np.uint64)),
                        pa.array(np.bincount(row, minlength=j - i)[full]),
                    ],
                    schema=schema,
                )

    return texts.mapInArrow(sketch, SKETCH)


def shingle_sets(texts: DataFrame) -> DataFrame:
    """(id, shingles): the distinct shingle hashes of each row of `texts` (id, text), in order, 4 bytes each."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            for i, j in _row_slices(starts):
                row, shingle, _, _ = weighted_shingles(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
                packed = np.ascontiguousarray(shingle >> np.uint64(20)).astype(np.uint32)
                bounds = np.searchsorted(row, np.arange(j - i + 1)).astype(np.int64) * 4
                sets = pa.LargeBinaryArray.from_buffers(pa.large_binary(), j - i, [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), sets.cast(pa.binary())], names=["id", "shingles"])

    return texts.mapInArrow(hashed, "id long, shingles binary")


@F.arrow_udf(T.DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left, right):
        x, y = np.frombuffer(a.as_buffer(), np.uint32), np.frombuffer(b.as_buffer(), np.uint32)
        both = np.sort(np.concatenate((x, y)))
        common = int((both[1:] == both[:-1]).sum())
        out.append(common / max(1, len(both) - common))
    return pa.array(out, pa.float64())


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The rows of `pairs` (a, b) whose shingle sets are at least that similar."""
    first = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
    both = first.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    return materialize(both.filter(jaccard("left", "right") >= similarity).select("a", "b"))


def _mixed_buckets(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of buckets whose texts are in several groups, with each text's group and the bucket's largest."""
    groups = components(links).select(F.col("node").alias("id"), "component")
    grouped = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = grouped.groupBy("bucket", "component").count()
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("most"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return materialize(grouped.join(mixed.select("bucket", F.col("most.component").alias("largest")), "bucket"))


def _across(mixed: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """In each bucket, all texts outside the largest group with all texts of other groups that can be as similar.

    A pair comes from the least of its common buckets.  With n shingles in both
    texts together and d in one of them only, the similarity is
    (n - d) / (n + d); the cells give a d that is never too high.
    """
    few = mixed.filter("component != largest").select(
        "bucket", F.col("id").alias("a"), F.col("component").alias("c"), F.col("odd").alias("x"), F.col("bands").alias("y"), F.col("size").alias("n")
    )
    d = " + ".join(f"bit_count(x[{k}] ^ odd[{k}])" for k in range(CELLS // 64))
    pairs = few.join(mixed, "bucket").filter(
        f"c != component and (a < id or component = largest) and (n + size - ({d})) / (n + size + {d}) >= {float(similarity)}D"
        " and array_min(array_intersect(y, bands)) = bucket"
    )
    return pairs.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()


def duplicate_classes(documents: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """(`key`, class_id, kept) for every row of `documents`; a class is named by its least key, the one that is kept.

    Documents belong to a class if links of at least `similarity` lead from one
    to the other.  Letter case and white space do not count.  Documents of one
    to four words link with exact copies only; null and empty ones link with
    none.  Rows that repeat a key share its class; a null key has class null
    and is kept.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.lower(text).alias("text"))
    sketched = materialize(sketches(texts.filter("id is not null")))
    copies = sketched.groupBy("words_a", "words_b").agg(F.min("id").alias("first"))
    nodes = materialize(
        sketched.join(copies.withColumnRenamed("first", "id").select("id").distinct(), "id", "left_semi").select("id", "bands", "odd", "size")
    )
    buckets = nodes.select("id", F.explode("bands").alias("bucket")).distinct()
    shared = buckets.groupBy("bucket").count().filter("count > 1")
    members = materialize(buckets.join(shared, "bucket"))
    known = members.groupBy("id").agg(F.sum("count").alias("known")).join(nodes.dropDuplicates(["id"]), "id")
    members = materialize(members.select("bucket", "id").join(known, "id"))
    centers = members.groupBy("bucket").agg(F.max(F.struct("known", (-F.col("id")).alias("id"))).alias("center"))
    candidates = (
        members.join(centers, "bucket")
        .select(F.col("id").alias("a"), (-F.col("center.id")).alias("b"))
        .filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    compared = SmallTable(members.select("id").distinct())
    sets = materialize(shingle_sets(texts.join(compared.side(), "id", "left_semi").select("id", "text"))).dropDuplicates(["id"])
    links = similar_pairs(candidates, sets, similarity)
    mixed = _mixed_buckets(members, links)
    if not mixed.isEmpty():
        links = links.union(similar_pairs(_across(mixed, similarity), sets, similarity))
    groups = components(links.union(sketched.join(copies, ["words_a", "words_b"]).filter("id != first").select("id", "first")))
    named = documents.select(key).join(groups.withColumnRenamed("node", "_node"), F.col(key) == F.col("_node"), "left")
    named = named.select(key, F.coalesce("component", key).alias("class_id"))
    return named.withColumn("kept", F.col(key).eqNullSafe(F.col("class_id")))


def without_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class, with all columns; of rows repeating a key one stays, and all with a null key.

    The texts stay where they are read if the keys to drop are few enough to
    be sent to every task; only rows that repeat a key are brought together.
    """
    dropped = SmallTable(duplicate_classes(documents, key, text).filter("not kept").select(key).distinct())
    kept = documents.join(dropped.side(), key, "left_anti").select(*documents.columns)
    repeated = SmallTable(documents.filter(F.col(key).isNotNull()).groupBy(key).count().filter("count > 1").select(key))
    if not repeated.rows:
        return kept
    once = kept.join(repeated.side(), key, "left_anti").select(*documents.columns)
    return once.unionByName(kept.join(repeated.side(), key, "left_semi").select(*documents.columns).dropDuplicates([key]))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, folder, "documents"))
