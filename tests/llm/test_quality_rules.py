import re
from collections import Counter

import numpy as np

from payforge.llm.quality_rules import judge, labelled_measures, learn_rules, quality_verdicts


def counted(text):
    """The same counts, by brute force."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


#: Made-up texts: null, empty, blank, overlapping repeats, non-ASCII space, quotes, long.
TEXTS = [
    None, "", " \t\n\x0b\r ", "one", "a b c", "a b c a b c", "a a a a a", "x\ny\nx\n\nx\n ", "é è | # <b> it's \\n",
    "a b c d a b c e b c e", " ".join(str(i % 700) for i in range(20_000)), "lone words here " * 40,
    " ".join(f"plain{i}" for i in range(80)),
]


def test_counts_equal_brute_force(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, counts string")
    rows = {r.doc_id: r for r in judge(df, []).collect()}
    assert len(rows) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        c = rows[i].counts
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words) == counted(t)
        assert rows[i].base_failed == (c.n_words < 50 or 100 * c.n_repeat_words > 50 * c.n_words)
    assert rows[12].kept and not rows[0].kept


def test_learned_list_separates_held_out_rows():
    rng = np.random.default_rng(5)
    x = {"a": rng.random(3000), "b": rng.random(3000)}
    bad = (x["a"] > 0.8) | ((x["b"] < 0.2) & (x["a"] < 0.5))
    half = {k: v[:1500] for k, v in x.items()}
    rules = learn_rules(half, bad[:1500])
    hit = np.logical_or.reduce([r.holds({k: v[1500:] for k, v in x.items()}) for r in rules])
    assert (hit == bad[1500:]).mean() > 0.97


def test_one_sided_or_no_labels_give_no_rules(spark):
    assert learn_rules({"a": np.arange(9.0)}, np.zeros(9)) == []
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert learn_rules(*labelled_measures(docs, labels)) == []


def test_labelled_documents_are_judged_right(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    rows = quality_verdicts(spark, folder).join(labels, "doc_id").filter("not base_failed").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.97
