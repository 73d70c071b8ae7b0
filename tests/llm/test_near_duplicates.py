import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from payforge.llm.components import components
from payforge.llm.hashing import text_bytes
from payforge.llm.near_duplicates import (
    _across,
    document_classes,
    duplicate_classes,
    signatures,
    sketches,
    weighted_shingles,
    without_duplicates,
)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Least key reachable over pairs of similarity 0.8, comparing all with all."""
    sets = {k: shingles(t) for k, t, *_ in rows}
    least = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def made_up_rows():
    """Copies, near copies, chains of near copies and odd rows of made-up words."""
    rng = np.random.default_rng(8)
    rows = []
    for _ in range(12):
        words = [f"w{i}" for i in rng.integers(0, 5000, 300)]
        for _ in range(6):
            rows.append((len(rows) + 5, " ".join(words), "k"))
            for _ in range(int(rng.integers(0, 9))):  # the next one differs a little more from the first
                words[int(rng.integers(0, 300))] = "changed"
    odd = [None, "", "  ", "two words", "Two\n words", "a b c d e", "a b c d f", rows[0][1].upper(), "x " * 9_000]
    return rows + [(500 + i, t, "k") for i, t in enumerate(odd)]


def test_classes_equal_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, class_id string").repartition(4)
    want = brute_force(rows)
    got = duplicate_classes(df).collect()
    assert {r.doc_id: r.class_id for r in got} == want and all(r.kept == (r.doc_id == r.class_id) for r in got)
    left = without_duplicates(spark.createDataFrame(rows + rows[:9], df.schema))
    assert left.columns == df.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))


def test_every_similar_pair_of_a_bucket_is_compared(spark):
    """Also of texts of made-up words that repeat different passages."""
    rng = np.random.default_rng(3)
    rows = []
    for n in (12, 100, 400, 3000):
        for _ in range(8):
            base = [f"w{i}" for i in rng.integers(0, 10**6, n)]
            for _ in range(5):
                words = list(base)
                words[int(rng.integers(0, n))] = "changed"
                at = int(rng.integers(0, n // 2))
                rows.append((len(rows), " ".join(words + words[at : at + n // 3] * int(rng.integers(0, 12)))))
    sets = [shingles(t) for _, t in rows]
    similar = {(a, b) for b in range(len(rows)) for a in range(b) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    one = sketches(spark.createDataFrame(rows, "id long, text string")).withColumns(
        {"bucket": F.lit(1).cast("long"), "bands": F.array(F.lit(1).cast("long")), "component": F.col("id"), "largest": F.lit(-1)}
    )
    got = {(r.a, r.b) for r in _across(one).collect()}
    assert len(similar) > 100 and similar <= got
    short = {(a, b) for a, b in got if b < 80}
    assert len(short - similar) < 10  # few others, where texts are short


def test_null_keys_and_no_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, None)], "doc_id long, text string")
    assert without_duplicates(df).count() == 3
    assert duplicate_classes(df.limit(0)).isEmpty()


def test_register_agreement_estimates_probability_jaccard():
    words = [f"w{i}" for i in range(404)]
    left, right = " ".join(words), " ".join(words[:304] + [f"v{i}" for i in range(100)])
    data, starts = text_bytes(pa.array([left, right] * 40))
    row, shingle, count, _ = weighted_shingles(data, starts)
    # Other random orders for every pair of rows.
    salted = (shingle + (row // 2).astype(np.uint64) * np.uint64(0x5DEECE66D)) & np.uint64((1 << 52) - 1)
    held = signatures(row, salted, 1 + np.log(count), 80)
    assert abs((held[::2] == held[1::2]).mean() - 300 / 500) < 0.03


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 300), (None, 3), (201, 200)]
    got = dict(map(tuple, components(spark.createDataFrame(pairs, "x long, y long")).collect()))
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {300: 300, 200: 200, 201: 200}
    assert got == want


def test_copies_in_the_corpus_share_a_class(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    documents = spark.read.parquet(f"{folder}/documents.parquet").filter("length(text) > 0")
    joined = documents.join(document_classes(spark, folder), "doc_id")
    assert joined.groupBy("text").agg({"class_id": "count", "doc_id": "min"}).count() >= joined.filter("kept").count()
    assert joined.groupBy("text").agg({"class_id": "min"}).count() == joined.select("text", "class_id").distinct().count()
