"""SentencePiece encoding with sampled segmentations, and lossless decoding.

Every text has many segmentations into pieces.  Forward filtering sums the
weights of all ways to reach each position of the piece lattice, and backward
sampling then draws one segmentation in proportion to its weight, from the end
of the text to its start.  The draws depend on the row's key alone, so reruns
and other partitionings give the same pieces.

No piece holds a space after another character, so a text's lattice is a chain
of small ones, one per word with the spaces before it.  Equal words share their
forward pass; all words of a slice of texts are filtered and sampled at once.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payforge.llm.corpus import read_table
from payforge.llm.hashing import RangeHashes, mix64, slices, text_bytes
from payforge.llm.memory import release_memory

_WORD = re.compile(r" *[^ \n]+| +|\n")
#: Bytes of text whose words are sampled at once.
SLICE_BYTES = 1 << 20
#: Pieces that are decoded at once.
SLICE_PIECES = 1 << 19


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass
class Lattices:
    """Lattices of distinct words.  Each word has a node before each of its bytes and one at its end."""

    end: np.ndarray  # a word's last node
    first: np.ndarray  # a word's first node
    arcs: np.ndarray  # by node: where its incoming arcs begin (the next node's begin where they end)
    source: np.ndarray  # by arc: the node it comes from
    piece: np.ndarray  # by arc: piece id
    chance: np.ndarray  # by arc: node number plus the summed probability of the node's arcs up to this one


class PieceModel:
    """A SentencePiece model with byte fallback, as tables.

    `temperature` above 1 makes rare segmentations more likely, below 1 less.
    Models of merge ranks (BPE) give no probabilities; a piece of rank r then
    weighs 1 / (r + 2).
    """

    def __init__(self, proto: bytes, temperature: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        n = model.vocab_size()
        scores = np.array([model.get_score(i) for i in range(n)])
        weights = -np.log(2 - scores) if (scores == np.round(scores)).all() else scores
        self.byte_weight = -np.log(n) / temperature
        self.byte_id = np.zeros(256, dtype=np.int32)
        self.texts: list[bytes] = [b""] * n
        plain = []
        for i in range(n):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                self.byte_id[value], self.texts[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = model.id_to_piece(i).replace("▁", " ")
                if re.search(r"[^ ] |\n", text):
                    raise ValueError(f"piece {i} spans words")
                self.texts[i] = text.encode()
                plain.append(i)
        if len(set(self.byte_id)) < 256:
            raise ValueError("the model has no byte fallback")
        data, starts = text_bytes(pa.array(self.texts, pa.binary()))
        self.piece_bytes, self.piece_starts = data, starts
        plain_ids = np.array(plain, dtype=np.int32)
        hashes = RangeHashes(data).of(starts[:-1], starts[1:])[plain_ids]
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], plain_ids[order]
        self.weights = weights / temperature
        self.lengths = np.unique(np.diff(starts)[plain_ids])
        self.maybe = np.zeros(1 << 20, dtype=bool)  # by the low bits of a hash: whether a piece may have it
        self.maybe[(hashes & np.uint64(0xFFFFF)).astype(np.int64)] = True

    def lattices(self, words: list[str]) -> Lattices:
        data, starts = text_bytes(pa.array(words, pa.string()))
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(starts))
        left = starts.astype(np.int32)[word + 1] - np.arange(len(data), dtype=np.int32)  # bytes from here to the word's end
        ranges = RangeHashes(data)
        begins = (data & 0xC0) != 0x80
        width = np.ones(len(data), dtype=np.int64) + (data >= 0xC0) + (data >= 0xE0) + (data >= 0xF0)
        lone = begins.copy()  # characters that are no piece by themselves
        source, target, piece, weight = [], [], [], []
        at = np.flatnonzero(begins)
        for length in self.lengths:
            at = at[left[at] >= length]
            h = ranges.of(at, at + length)
            maybe = self.maybe[(h & np.uint64(0xFFFFF)).astype(np.int64)]
            starting, at, h = at, at[maybe], h[maybe]
            k = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
            hit = self.hashes[k] == h
            at, ids = at[hit], self.ids[k[hit]]
            lone[at[width[at] == length]] = False
            source.append((at + word[at]).astype(np.int32))
            target.append(source[-1] + np.int32(length))
            piece.append(ids)
            weight.append(self.weights[ids])
            at = starting
        at = np.flatnonzero(np.repeat(lone[begins], width[begins]))
        source.append((at + word[at]).astype(np.int32))
        target.append(source[-1] + np.int32(1))
        piece.append(self.byte_id[data[at]])
        weight.append(np.full(len(at), self.byte_weight))

        source, target, piece, weight = map(np.concatenate, (source, target, piece, weight))
        order = np.argsort(target, kind="stable")
        source, target, piece, weight = source[order], target[order], piece[order], weight[order]
        first = starts[:-1] + np.arange(len(words))
        nodes = len(data) + len(words)
        arcs = np.searchsorted(target, np.arange(nodes + 1))

        # Forward filtering: the nodes at one distance from their word's start, for all words at once.
        total = np.full(nodes, -np.inf)
        total[first] = 0
        reached = np.flatnonzero(arcs[1:] > arcs[:-1])
        depth = reached - first[np.searchsorted(first, reached, side="right") - 1]
        by_depth = np.argsort(depth, kind="stable")
        reached, bounds = reached[by_depth], np.flatnonzero(np.diff(depth[by_depth], prepend=-1, append=np.iinfo(np.int64).max))
        for a, b in zip(bounds, bounds[1:]):
            at = reached[a:b]
            n = arcs[at + 1] - arcs[at]
            begin = np.cumsum(n) - n
            arc = np.repeat(arcs[at] - begin, n) + np.arange(n.sum())
            total[at] = np.logaddexp.reduceat(total[source[arc]] + weight[arc], begin)
        share = np.cumsum(np.exp(total[source] + weight - total[target]))
        before = np.concatenate(([0.0], share))[arcs[target]]
        return Lattices(first + np.diff(starts), first, arcs, source, piece, target + np.minimum(share - before, 1.0))

    def encode(self, data: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts and where each text's ids begin; `keys` seeds each text's draws."""
        known: dict[str, int] = defaultdict(count().__next__)  # numbers words as they come
        codes, counts = [], np.zeros(len(keys), dtype=np.int64)
        raw = data.tobytes()
        for i in range(len(keys)):
            if starts[i + 1] > starts[i]:  # as the model asks, a text begins with a space
                found = _WORD.findall(" " + raw[starts[i] : starts[i + 1]].decode())
                codes.extend(map(known.__getitem__, found))
                counts[i] = len(found)
        if not codes:
            return np.zeros(0, dtype=np.int32), np.zeros(len(keys) + 1, dtype=np.int64)
        lattice = self.lattices(list(known))
        code_of = np.array(codes)
        text_of = np.repeat(np.arange(len(keys)), counts)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
        seeds = mix64(keys.astype(np.uint64)[text_of] + mix64(place.astype(np.uint64) + np.uint64(1)))

        live = np.argsort(code_of, kind="stable")  # equal words side by side: their arcs are then near at hand
        node, seeds = lattice.end[code_of[live]], seeds[live]
        drawn: list[tuple[np.ndarray, np.ndarray]] = []
        while len(live):
            seeds = mix64(seeds + np.uint64(0x9E3779B97F4A7C15))
            u = (seeds >> np.uint64(11)) * 2.0**-53
            arc = np.searchsorted(lattice.chance, node + u, side="right")
            arc = np.clip(arc, lattice.arcs[node], lattice.arcs[node + 1] - 1)
            drawn.append((live, lattice.piece[arc]))
            node = lattice.source[arc]
            on = node != lattice.first[code_of[live]]
            live, node, seeds = live[on], node[on], seeds[on]
        pieces = np.zeros(len(codes), dtype=np.int64)
        for step, (at, _) in enumerate(drawn):
            pieces[at] = step + 1
        ends = np.cumsum(pieces)
        out = np.empty(ends[-1], dtype=np.int32)
        for step, (at, ids) in enumerate(drawn):
            out[ends[at] - 1 - step] = ids
        return out, np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(counts)))]

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, and where each begins."""
        lengths = self.piece_starts[ids + 1] - self.piece_starts[ids]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        data = self.piece_bytes[np.repeat(self.piece_starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])]
        begins = ends[starts]
        added = begins[:-1][np.diff(begins) > 0]  # the space that encoding put before each text
        return np.delete(data, added), begins - np.concatenate(([0], np.cumsum(np.diff(begins) > 0)))

    def sampled(self, texts: pa.Array, keys: np.ndarray) -> Iterator[pa.StructArray]:
        """Piece ids of all texts, and whether decoding restores them, slice by slice: ids take more room than texts."""
        data, starts = text_bytes(texts)
        for i, j in slices(starts, SLICE_BYTES):
            held, own = data[starts[i] : starts[j]], starts[i : j + 1] - starts[i]
            ids, begins = self.encode(held, own, keys[i:j])
            back, at = self.decode(ids, begins)
            restored = np.diff(at) == np.diff(own)
            if not restored.all() or (back != held).any():
                restored = np.array([np.array_equal(back[at[k] : at[k + 1]], held[own[k] : own[k + 1]]) for k in range(j - i)])
            lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids))
            yield pa.StructArray.from_arrays([lists, pa.array(restored)], ["ids", "restored"])


def with_pieces(
    texts: DataFrame, model: str | None = None, text: str = "text", key: str = "doc_id", seed: int = 0, temperature: float = 1.0
) -> DataFrame:
    """`texts` with ids, an array of sampled piece ids, and restored (replacing columns of these names).

    `restored` tells whether decoding the ids gives the text again, byte for
    byte; each task checks that as it encodes.  Null and empty texts have no ids.  Rows with equal key and text get equal
    ids; a null key is a key.  The model file is read here and sent along.
    """
    with open(model or default_model(), "rb") as f:
        proto = f.read()

    @F.arrow_udf("ids array<int>, restored boolean")
    def encoded(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        pieces = PieceModel(proto, temperature)
        for column, keys in batches:
            yield from pieces.sampled(column, keys.to_numpy(zero_copy_only=False))
            release_memory()

    made = texts.withColumn("_pieces", encoded(F.col(text), F.xxhash64(F.lit(seed), F.col(key))))
    return made.withColumns({"ids": F.col("_pieces.ids"), "restored": F.col("_pieces.restored")}).drop("_pieces")


def with_decoded(texts: DataFrame, model: str | None = None, ids: str = "ids") -> DataFrame:
    """`texts` with a column decoded, the text that the ids stand for; null ids give an empty text."""
    with open(model or default_model(), "rb") as f:
        proto = f.read()

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = PieceModel(proto)
        for column in batches:
            lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            starts = np.concatenate(([0], np.cumsum(lengths)))
            ids, parts = column.flatten().to_numpy(zero_copy_only=False), [pa.array([], pa.string())]
            for i, j in slices(starts, SLICE_PIECES):
                data, begins = pieces.decode(ids[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
                bounds, held = pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))
                parts.append(pa.StringArray.from_buffers(j - i, bounds, held))
            yield pa.concat_arrays(parts)

    return texts.withColumn("decoded", decoded(ids))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled piece ids of every document, and whether decoding them restores the text."""
    documents = with_pieces(read_table(spark, folder, "documents").select("doc_id", "text"))
    return documents.select("doc_id", "ids", F.size("ids").alias("n_ids"), "restored")
