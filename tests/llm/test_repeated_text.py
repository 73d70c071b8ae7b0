import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from payforge.llm import repeated_text
from payforge.llm.repeated_text import remove_repeats, repeat_report
from payforge.llm.suffix_array import suffix_array


def brute_force(rows, length=50):
    """What to remove of every text, from a table of where each string first starts."""
    texts = {k: (t or "").encode() for k, t, *_ in rows}
    first = {}
    for k in sorted(texts):
        for p in range(len(texts[k]) - length + 1):
            first.setdefault(texts[k][p : p + length], k)
    out = {}
    for k, t in texts.items():
        gone = np.zeros(len(t), dtype=bool)
        for p in range(len(t) - length + 1):
            if first[t[p : p + length]] < k:
                gone[p : p + length] = True
        out[k] = gone
    return texts, out


def made_up_rows():
    """Random words in few letters, with shared passages, copies, runs of one letter and odd rows."""
    rng = np.random.default_rng(11)
    word = lambda: "".join(rng.choice(list("abé"), rng.integers(1, 6)))
    passages = [" ".join(word() for _ in range(rng.integers(5, 60))) for _ in range(8)]
    rows = []
    for k in range(120):
        parts = [" ".join(word() for _ in range(rng.integers(0, 40))) for _ in range(3)]
        parts += [passages[i][rng.integers(0, 9) :] for i in rng.integers(0, 8, rng.integers(0, 3))]
        rows.append((1000 - k * 7, "\n".join(rng.permutation(parts)), "k"))
    rows += [(i, t, "k") for i, t in enumerate(["x" * 49, "x" * 50, "x" * 51, "x" * 300, None, "", rows[3][1], rows[3][1] + "!", "\0" * 70, "\0" * 60])]
    return rows


@pytest.mark.parametrize("block_bytes", [3_000, 16 << 20])
def test_removes_what_brute_force_removes(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block_bytes)
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, remaining string").repartition(5)
    texts, gone = brute_force(rows)
    got = {r.doc_id: r for r in repeat_report(df).collect()}
    assert len(got) == len(rows)
    for k, t in texts.items():
        kept = np.frombuffer(t, dtype=np.uint8)[~gone[k]].tobytes()
        spans = int((gone[k] & ~np.concatenate(([False], gone[k]))[:-1]).sum())
        r = got[k]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(t), gone[k].sum(), spans, hashlib.sha256(kept).hexdigest())
    out = remove_repeats(df)
    assert out.columns == df.columns
    for r in out.collect():
        kept = np.frombuffer(texts[r.doc_id], dtype=np.uint8)[~gone[r.doc_id]].tobytes().decode(errors="ignore")
        assert r.remaining == "k" and len(kept) - 60 <= len(r.text) <= len(kept)


def test_repeated_null_and_missing_rows(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    df = spark.createDataFrame([(1, text), (1, text), (None, text), (None, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeat_report(df).collect()) == [0, 0, len(text), len(text)]
    assert repeat_report(df.limit(0)).isEmpty()
    odd = df.withColumn("crawl-date", F.lit("x")).withColumn("a.b", F.lit(1))
    assert remove_repeats(odd).columns == odd.columns and remove_repeats(odd).filter("`a.b` = 1 AND `crawl-date` = 'x'").count() == 4


def test_suffixes_are_in_order():
    rng = np.random.default_rng(3)
    for _ in range(200):
        text = np.concatenate(([0], rng.integers(0, rng.integers(2, 5), rng.integers(1, 80)), [0])).astype(np.uint8)
        order, raw = suffix_array(text, 16), text.tobytes()
        part = [raw[i:].split(b"\0")[0][:16] for i in order]
        assert sorted(order) == list(range(len(text))) and part == sorted(part)
