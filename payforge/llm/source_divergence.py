"""How far the words of each source lie from those of other sources in the same language.

A source whose word use differs much from its peers often holds boilerplate,
spam or text in another language.  A term's probability in a group of texts is
smoothed over the terms that the language keeps, and two groups are compared by
the squared difference of their probabilities over that of the second group
(a chi-square distance), all in whole numbers.

The terms that set a source apart most are found without ranking all of them.
A term gains by a higher count in the source, by a lower count in the language
and, in a tie, by its place in the alphabet.  So a term with `top` others that are
at least as good in all three can never be among the first `top`.  Every task
keeps only the terms with fewer (a skyband), and the ranking is made over those.

1. Texts are counted into one row per language, source and term.
2. Terms in enough documents are kept, with their counts in every source.
3. Tasks add up the distances between sources, and keep their skybands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payforge.llm.corpus import read_table
from payforge.llm.hashing import slices, text_bytes
from payforge.operators.joins import SmallTable, materialize

#: Documents of a language that a term has to occur in, and terms reported for a source.
LEAST_DOCUMENTS, TOP = 3, 200
#: Probabilities are in parts of this number.
SCALE = 1_000_000_000
SLICE_BYTES = 8 << 20

_LETTER = np.zeros(256, dtype=bool)  # ASCII letters and all bytes of other characters
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(data: np.ndarray, starts: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Every term of some texts in order, and the row that each is from."""
    letter = np.concatenate(([False], _LETTER[data], [False]))
    fresh = np.zeros(len(data) + 1, dtype=bool)
    fresh[starts] = True  # no term goes on from one text to the next
    first = np.flatnonzero(letter[1:-1] & (~letter[:-2] | fresh[:-1]))
    last = np.flatnonzero(letter[1:-1] & (~letter[2:] | fresh[1:]))
    bounds = np.concatenate(([0], np.cumsum(last + 1 - first))).astype(np.int64)
    held = np.ascontiguousarray(_LOWER[data[letter[1:-1]]])
    terms = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(held))
    return terms.dictionary_encode(), np.searchsorted(starts, first, side="right") - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, by language and source; an empty term stands for the group itself."""
    for batch in batches:
        groups = pa.StructArray.from_arrays([batch["lang"], batch["source"]], names=["lang", "source"])
        names = pa.Table.from_struct_array(groups).group_by(["lang", "source"]).aggregate([])
        known = {pair: i for i, pair in enumerate(zip(names["lang"].to_pylist(), names["source"].to_pylist()))}
        group = np.array([known[pair] for pair in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())], dtype=np.int64)
        none = np.zeros(len(names), dtype=np.int64)
        yield pa.record_batch({
            "lang": names["lang"].combine_chunks(), "source": names["source"].combine_chunks(),
            "term": pa.array([""] * len(names)), "n": none, "docs": none,
        })
        data, starts = text_bytes(batch["text"])
        for i, j in slices(starts, SLICE_BYTES):
            terms, row = _terms(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
            if not len(terms):
                continue
            code, size = terms.indices.to_numpy().astype(np.int64), len(terms.dictionary)
            in_row, n = np.unique(row * size + code, return_counts=True)
            key = group[i + in_row // size] * size + in_row % size
            key, place, docs = np.unique(key, return_inverse=True, return_counts=True)
            total = np.zeros(len(key), dtype=np.int64)
            np.add.at(total, place, n)
            at = pa.array(key // size)
            yield pa.record_batch({
                "lang": names["lang"].combine_chunks().take(at), "source": names["source"].combine_chunks().take(at),
                "term": terms.dictionary.take(pa.array(key % size)).cast(pa.string()), "n": total, "docs": docs.astype(np.int64),
            })


def probability(count: np.ndarray, total: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / (total + kept)), by long division, so that no product leaves 64 bits."""
    over = total + kept
    step = SCALE // 100_000
    high, rest = np.divmod((count + 1) * 100_000, over)
    return 1 + high * step + rest * step // over


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """The rows of each language in a batch, with the counts in every source and the totals of the sources."""
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        for lang in pc.unique(batch["lang"]):
            some = rows.filter(pc.equal(rows["lang"], lang)).combine_chunks()
            counts = pc.list_flatten(some["counts"]).to_numpy().reshape(len(some), -1)
            yield some, counts, np.array(some["totals"][0].as_py(), dtype=np.int64)


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of the distance between any two sources that comes from the terms of a batch."""
    for rows, counts, totals in _by_language(batches):
        p, n = probability(counts, totals, rows["kept"].to_numpy()[:, None]), len(totals)
        value = np.array([distance(p[:, [a]], p).sum(axis=0) for a in range(n)]).reshape(-1)
        a, b = np.divmod(np.arange(n * n), n)
        yield pa.record_batch({"lang": pa.array([rows["lang"][0].as_py()] * (n * n)), "a": a, "b": b, "value": value})


def skyband(count: np.ndarray, common: np.ndarray, place: np.ndarray, k: int, block: int = 512) -> np.ndarray:
    """Points with fewer than `k` others of at least their `count`, at most their `common` and a smaller `place`.

    Points are taken from the best count on and compared with those kept so far,
    which is enough: a point with `k` better ones has `k` better ones that are kept.
    """
    order = np.lexsort((place, common, -count))
    kept = order[:0]
    for i in range(0, len(order), block):
        new = order[i : i + block]
        before = np.concatenate((kept, new))
        better = (common[before] <= common[new, None]) & (place[before] < place[new, None]) & (count[before] >= count[new, None])
        kept = np.concatenate((kept, new[better.sum(axis=1) < k]))
    return kept


def _skybands(top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], pa.Table] = {}

        def trim(points: pa.Table) -> pa.Table:
            place = np.empty(len(points), dtype=np.int64)
            place[pc.sort_indices(points["term"]).to_numpy()] = np.arange(len(points))
            return points.take(pa.array(skyband(points["n"].to_numpy(), points["lang_n"].to_numpy(), place, top))).combine_chunks()

        for rows, counts, totals in _by_language(batches):
            for at in range(len(totals)):
                some = np.flatnonzero(counts[:, at])
                points = rows.select(["lang", "term", "lang_n"]).take(pa.array(some))
                points = points.append_column("at", pa.array(np.full(len(some), at))).append_column("n", pa.array(counts[some, at]))
                group = (rows["lang"][0].as_py(), at)
                held[group] = trim(pa.concat_tables([held[group], points]) if group in held else points)
        for points in held.values():
            yield from points.select(["lang", "at", "term", "n", "lang_n"]).to_batches()

    return run


def source_divergence(documents: DataFrame, *, least_documents: int = LEAST_DOCUMENTS, top: int = TOP) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart from its language.

    Part `pair` has a row for every other source of the language, part `term`
    the `top` terms that are more likely in the source than in its language.
    Null text, lang and source read as empty.  A language without kept terms has
    distances of 0.  Repeated documents count as often as they occur.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    counts = materialize(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = materialize(
        counts.filter("term <> ''").groupBy("lang", "term").agg(
            F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source")
        ).filter(F.col("docs") >= least_documents)
    )
    totals = terms.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.filter("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left")
    sources = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_total"))
    languages = SmallTable(sources.join(sizes, "lang", "left"))

    in_all = terms.join(languages.side(), "lang").select(
        "lang", "term", "lang_n", "kept", F.expr("sources.total AS totals"),
        F.expr("transform(sources, s -> coalesce(by_source[s.source], 0L)) AS counts"),
    )
    sums = in_all.mapInArrow(_distances, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = (
        languages.df.select("lang", "sources", F.posexplode("sources.source").alias("a", "source"))
        .select("lang", "a", "source", F.posexplode("sources.source").alias("b", "item")).filter("a <> b")
        .join(sums, ["lang", "a", "b"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )

    bands = in_all.mapInArrow(_skybands(top), "lang string, at long, term string, n long, lang_n long")
    p = "1 + CAST({0}BD * ({1} + 1) DIV ({2} + kept) AS BIGINT)"
    apart = (
        bands.join(languages.side(), "lang")
        .select(
            "lang", F.expr("sources[at].source AS source"), "term",
            F.expr(p.format(SCALE, "n", "sources[at].total") + " AS p"), F.expr(p.format(SCALE, "lang_n", "lang_total") + " AS q"),
        )
        .filter("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV q AS value"))
    )
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = apart.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(ranked)


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all sources of the folder's documents."""
    return source_divergence(read_table(spark, folder, "documents"))
