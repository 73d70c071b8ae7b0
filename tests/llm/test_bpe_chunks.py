import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from payforge.llm import bpe_chunks
from payforge.llm.bpe_chunks import decode, default_model, encode, token_report


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_model())


def made_up_texts():
    """Texts that are hard to cut: contractions, runs of white space, special pieces, and no spaces at all."""
    rng = np.random.default_rng(2)
    bits = ["'re", "'ll", "'", " ", "  ", "\n", "\t \n", "<|endoftext|>", "<|endo", "ab", "Zeit", "é", "𝄞", "日本", "12", "345", "...", " the", " of", " ", "　x", "\0"]
    texts = ["".join(rng.choice(bits, rng.integers(1, 400))) for _ in range(150)]
    shared = "".join(rng.choice(bits, 3000))
    texts += [shared, shared, shared[5:], "intro " + shared + " end", None, "", " ", "x" * 30_000, " " * 3_000 + "a", "Q" + "é" * 999]
    return texts


@pytest.mark.parametrize("cut_bits", [2, 5, 10])
def test_ids_are_those_of_the_whole_text(spark, tokenizer, cut_bits):
    texts = made_up_texts()
    df = spark.createDataFrame([(i % 140, t, i) for i, t in enumerate(texts)], "doc_id long, text string, `part-no` long").repartition(3)
    got = {r["part-no"]: r for r in encode(df, cut_bits=cut_bits).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i].doc_id == i % 140 and got[i].ids == tokenizer.encode(t or "", add_special_tokens=False).ids


def test_decoding_restores_the_texts(spark):
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    assert {r.id: r.text for r in decode(encode(df)).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode(df.limit(0)).isEmpty()


def test_very_long_white_space(tokenizer):
    with open(default_model(), encoding="utf-8") as f:
        vocabulary = bpe_chunks.vocabulary(f.read())
    text = " " * 1_000_000 + "a"
    assert vocabulary.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_report_of_a_corpus(spark, data_dir, tokenizer):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = token_report(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False))]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), *digests)
