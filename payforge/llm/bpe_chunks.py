"""Encoding texts with a byte-level BPE vocabulary, each shared stretch of text only once, and decoding them.

Texts are cut where a rolling hash of the bytes before says so.  Equal passages are
so cut alike wherever they stand, and a chunk that many documents share is encoded
once.  A cut may part a word, and then the pieces beside it are wrong.  So the text
around each cut, from the last sure beginning of a word before it to the next one
after it, is encoded again as a whole.  Where the result differs from that of the two
sides, it takes their place.

Every task remembers the chunks that it met last, so a chunk is encoded once in a
task.  To share them between tasks, all texts and ids would have to be moved, which
costs more than encoding a chunk again.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payforge.llm.corpus import read_table
from payforge.llm.hashing import RangeHashes, slices, text_bytes

#: A cut follows `WINDOW` bytes whose hash ends in `CUT_BITS` zeros, which is one place in about a thousand.
WINDOW, CUT_BITS = 24, 10
#: Text that is encoded at once, and ids that a task remembers.
SLICE_BYTES, KNOWN_BYTES = 1 << 20, 32 << 20
MODEL_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies split text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Vocabulary:
    """The vocabulary of a tokenizer file, whose ids have to be in the order of its merges."""

    def __init__(self, definition: str):
        held = json.loads(definition)
        pieces = held["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        # Bytes that do not print are written as the characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
        ranks = {bytes(byte[c] for c in piece): i for piece, i in pieces.items() if piece not in self.special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)
        self.definition = definition

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # very long runs of white space exceed what the fast one can match
            slow = Tokenizer.from_str(self.definition)
            return np.array(slow.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def cuts(data: np.ndarray, starts: np.ndarray, bits: int = CUT_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where to cut some texts, with the sure word beginnings at or before and at or after each cut.

    A word begins at every space after another printed ASCII character, whatever
    stands around them.  Of several cuts without one in between, the first is
    taken, so no two repairs overlap.
    """
    word = np.flatnonzero((data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)) + 1
    sure = np.unique(np.concatenate((word, starts)))
    at = np.flatnonzero(RangeHashes(data).every(WINDOW) << np.uint64(64 - bits) == 0) + WINDOW
    at = at[at < len(data)]
    at = at[(data[at] & 0xC0) != 0x80]  # not within a character
    row = np.searchsorted(starts, at, side="right") - 1
    at = at[at - starts[row] >= WINDOW]  # the window lies in one text
    after = np.searchsorted(sure, at)
    _, first = np.unique(2 * after + (sure[after] == at), return_index=True)
    at, after = at[first], after[first]
    before = np.where(sure[after] == at, after, after - 1)
    return at, sure[before], sure[after]


class _Known:
    """Ids of the chunks that a task met last, up to `most` bytes."""

    def __init__(self, most: int = KNOWN_BYTES):
        self.most, self.size = most, 0
        self.held: dict[bytes, np.ndarray] = {}

    def ids(self, model: Vocabulary, chunk: bytes) -> np.ndarray:
        digest = hashlib.blake2b(chunk, digest_size=16).digest()
        ids = self.held.pop(digest, None)
        if ids is None:
            ids = model.encode(chunk.decode())
            self.size += ids.nbytes
            while self.held and self.size > self.most:
                self.size -= self.held.pop(next(iter(self.held))).nbytes
        self.held[digest] = ids  # now the last
        return ids


def chunked_ids(model: Vocabulary, known: _Known, data: np.ndarray, starts: np.ndarray, cut_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some texts, and where those of each text begin."""
    at, before, after = cuts(data, starts, cut_bits)
    raw, repairs = data.tobytes(), {}
    for a, left, right in zip(at.tolist(), before.tolist(), after.tolist()):
        if left < right:
            sides = model.encode(raw[left:a].decode()), model.encode(raw[a:right].decode())
            whole = model.encode(raw[left:right].decode())
            if not np.array_equal(np.concatenate(sides), whole):
                repairs[a] = len(sides[0]), len(sides[1]), whole
    begin = np.unique(np.concatenate((starts, at)))
    pieces, ends, size = [np.zeros(0, dtype=np.uint32)], np.zeros(len(begin), dtype=np.int64), 0
    for k, (a, b) in enumerate(zip(begin[:-1].tolist(), begin[1:].tolist())):
        _, skip, patch = repairs.get(a, (0, 0, None))
        drop = repairs[b][0] if b in repairs else 0
        ids = known.ids(model, raw[a:b])
        if patch is not None:
            pieces.append(patch)
            size += len(patch)
        pieces.append(ids[skip : len(ids) - drop])
        size += len(pieces[-1])
        ends[k + 1] = size
    return np.concatenate(pieces), ends[np.searchsorted(begin, starts)]


def _made_of_ids(model: str | None, kind: str, made: Callable[[Vocabulary, np.ndarray, np.ndarray], pa.Array], cut_bits: int) -> Callable:
    """A column function of texts that makes an array of type `kind` from the ids of some texts at a time."""
    with open(model or default_model(), encoding="utf-8") as f:
        definition = f.read()

    @F.arrow_udf(kind)
    def column(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held, known = vocabulary(definition), _Known()
        for texts in batches:
            data, starts = text_bytes(texts)
            parts = [made(held, np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64))]
            for i, j in slices(starts, SLICE_BYTES):
                parts.append(made(held, *chunked_ids(held, known, data[starts[i] : starts[j]], starts[i : j + 1] - starts[i], cut_bits)))
            yield pa.concat_arrays(parts)

    return column


def _lists(_: Vocabulary, ids: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids.view(np.int32)))


def encode(texts: DataFrame, model: str | None = None, text: str = "text", cut_bits: int = CUT_BITS) -> DataFrame:
    """`texts` with the column `text` replaced by `ids`, the array of its piece ids.

    `decode` restores the text.  Null and empty texts have no ids; the strings of
    special pieces become those pieces.  Repeated rows and keys stay as they are.
    `model` is a tokenizer file, which is read here and sent along.
    """
    encoded = _made_of_ids(model, "array<int>", _lists, cut_bits)
    return texts.select(*[encoded(text).alias("ids") if c == text else F.col(f"`{c}`") for c in texts.columns])


def decode(encoded: DataFrame, model: str | None = None, ids: str = "ids") -> DataFrame:
    """`encoded` with the column `ids` replaced by the text that it stands for; null ids give an empty text."""
    with open(model or default_model(), encoding="utf-8") as f:
        definition = f.read()

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = vocabulary(definition)
        for column in batches:
            yield pa.array([held.fast.decode(x or []) for x in column.to_pylist()], pa.string())

    return encoded.select(*[decoded(ids).alias("text") if c == ids else F.col(f"`{c}`") for c in encoded.columns])


def _digests(model: Vocabulary, ids: np.ndarray, begins: np.ndarray) -> pa.Array:
    rows = [ids[a:b].tolist() for a, b in zip(begins[:-1], begins[1:])]
    listed = [",".join(map(str, row)).encode() for row in rows]
    return pa.StructArray.from_arrays(
        [
            pa.array(np.diff(begins)),
            pa.array([hashlib.sha256(x).hexdigest() for x in listed], pa.string()),
            pa.array([hashlib.sha256(model.fast.decode_bytes(row)).hexdigest() for row in rows], pa.string()),
        ],
        ["n_tokens", "ids_sha256", "decoded_sha256"],
    )


def with_digests(texts: DataFrame, model: str | None = None, text: str = "text", cut_bits: int = CUT_BITS) -> DataFrame:
    """`texts` with the column `text` replaced by its number of ids, the SHA-256 of the ids and that of the text decoded from them."""
    digests = _made_of_ids(model, "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>", _digests, cut_bits)
    made = texts.withColumn("_made", digests(text))
    return made.select(*[F.col(f"`{c}`") for c in texts.columns if c != text], "_made.*")


def token_report(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Number and digest of the ids of every document, and the digest of the text decoded from them."""
    return with_digests(read_table(spark, folder, "documents").select("doc_id", "text"), model)
