import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from payforge.llm.hashing import text_bytes
from payforge.llm.piece_sampling import SLICE_BYTES, PieceModel, default_model, document_pieces, with_decoded, with_pieces

#: Made-up texts with spaces in odd places, characters without a piece, and the mark that models use for a space.
TEXTS = [None, "", " ", "\n", "a", "  two  spaces \n\n x ", "▁ is no space", "☃𝄞 naïve 日本語", "tab\tand\x00null", " " * 99, "word " * 20_000, "x" * 5_000]


@pytest.fixture(scope="module")
def model():
    with open(default_model(), "rb") as f:
        return PieceModel(f.read())


def test_decoding_restores_every_text_and_keys_seed_the_pieces(spark):
    rows = [(i, t, "old") for i, t in enumerate(TEXTS)] + [(10, TEXTS[10], "old"), (77, TEXTS[10], "old"), (None, "a b", "old")]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = with_decoded(with_pieces(df.repartition(3))).collect()
    assert len(out) == len(rows) and all(r.decoded == (r.text or "") for r in out)
    assert all(r.ids == [] for r in out if not r.text)
    ids = [(r.doc_id, tuple(r.ids)) for r in out if r.text == TEXTS[10]]
    assert len(set(ids)) == 2 and len({i for _, i in ids}) == 2
    again = with_pieces(df.coalesce(1)).collect()
    assert {(r.doc_id, tuple(r.ids)) for r in again} == {(r.doc_id, tuple(r.ids)) for r in out}
    assert with_pieces(df.limit(0)).isEmpty()


def test_pieces_leave_slice_by_slice(model):
    texts = pa.array(["some words " * 20_000] * 12 + [None])  # made up: more than a slice holds
    parts = list(model.sampled(texts, np.arange(len(texts))))
    assert sum(map(len, parts)) == len(texts) and len(parts) > 2
    assert all(len(p) * len(texts[0].as_py()) <= SLICE_BYTES + len(texts[0].as_py()) for p in parts)
    data, starts = text_bytes(texts)
    ids, begins = model.encode(data, starts, np.arange(len(texts)))
    assert [r["ids"] for p in parts for r in p.to_pylist()] == [ids[a:b].tolist() for a, b in zip(begins, begins[1:])]
    assert all(r["restored"] for p in parts for r in p.to_pylist())


def test_segmentations_come_in_proportion_to_their_weight(model):
    word, weight = b" these", {t: model.weights[i] for i, t in enumerate(model.texts) if i not in model.byte_id and t}
    ways = {}

    def split(at, parts, total):
        if at == len(word):
            ways[tuple(parts)] = math.exp(total)
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in weight:
                split(end, [*parts, word[at:end]], total + weight[word[at:end]])

    split(0, [], 0.0)
    n = 40_000
    data, starts = text_bytes(pa.array([word[1:].decode()] * n))
    ids, begins = model.encode(data, starts, np.arange(n))
    seen = Counter(tuple(model.texts[i] for i in ids[a:b]) for a, b in zip(begins, begins[1:]))
    assert set(seen) <= set(ways) and len(seen) > 3
    for way, w in ways.items():
        p = w / sum(ways.values())
        assert abs(seen[way] / n - p) < 5 * math.sqrt(p * (1 - p) / n) + 1e-4


def test_documents_are_restored(spark, data_dir):
    assert document_pieces(spark, f"{data_dir}/sf0.001").filter("not restored").isEmpty()
