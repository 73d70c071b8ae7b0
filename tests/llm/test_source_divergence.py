import re
from collections import Counter, defaultdict

import numpy as np

from payforge.llm.source_divergence import divergence_report, probability, skyband, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least=3, top=200):
    """All distances and ranks from plain counters."""
    groups, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = set()
    for (lang, source), mine in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least]
        peers = {s: c for (other, s), c in groups.items() if other == lang}

        def p(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        own, whole = p(mine), p(sum(peers.values(), Counter()))
        pairs = []
        for s, counts in peers.items():
            if s != source:
                q = p(counts)
                pairs.append((s, sum((own[t] - q[t]) ** 2 // q[t] for t in kept)))
        apart = [(t, (own[t] - whole[t]) ** 2 // whole[t]) for t in kept if mine[t] and own[t] > whole[t]]
        for part, found, most in (("pair", pairs, None), ("term", apart, top)):
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(found[:most], 1)}
    return out


def made_up_rows():
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abAé𝄞ß"), rng.integers(1, 5))) for _ in range(400)]
    rows = []
    for k in range(300):
        text = " ".join(words[int(i)] for i in rng.zipf(1.3, rng.integers(0, 60)) % 400)
        rows.append((text, "xy"[k % 2], f"s{k % 5}"))
    rows += [(None, "x", "s0"), ("", "x", "silent"), ("1 2 3", "alone", "a"), ("Once only", "alone", "b"), ("a B-a_b\x7fa", None, None), ("É é", "x", None)]
    return rows + rows[:7]


def test_matches_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "z") for r in rows], "text string, lang string, source string, term string").repartition(4)
    for top in (200, 4):
        got = [tuple(r) for r in source_divergence(df, top=top).collect()]
        assert len(got) == len(set(got)) and set(got) == brute_force(rows, top=top)
    assert source_divergence(df.limit(0)).isEmpty()


def test_skyband_keeps_points_with_few_better_ones():
    rng = np.random.default_rng(1)
    for k in (1, 3, 20):
        count, common, place = rng.integers(1, 9, 700), rng.integers(1, 9, 700), rng.permutation(700)
        better = (count >= count[:, None]) & (common <= common[:, None]) & (place < place[:, None])
        assert sorted(skyband(count, common, place, k, block=64)) == list(np.flatnonzero(better.sum(axis=1) < k))


def test_probability_is_exact_for_large_counts():
    count, total = 31_415_926_535_897, 91_000_000_000_000
    assert probability(np.array([count]), np.array([total]), np.array([7]))[0] == 1 + 10**9 * (count + 1) // (total + 7)


def test_report_of_a_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()]
    assert {tuple(r) for r in divergence_report(spark, folder).collect()} == brute_force(rows)
