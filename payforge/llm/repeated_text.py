"""Removing text that repeats across documents, found with suffix arrays.

Every byte covered by a 50-byte string that also starts in a document with a
smaller id is removed.  A suffix array over a whole corpus fits no machine, so
the strings are dealt out by content: of the byte grams in a string, the one
with the least hash is its anchor, and equal strings have equal anchors.
Neighbouring strings with the same anchor travel together as one segment.

1. Documents are cut into segments; anchors that occur in one document only are
   sorted out by exchanging their hashes.
2. The other segments go to the bucket of their anchor, one copy of each from
   every block of documents.
3. A bucket sorts the suffixes of its segments; neighbours that share 50 bytes
   are equal strings, and the smallest document of each such group is known.
4. Each block learns which of its strings start in a smaller document, and cuts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payforge.llm.corpus import read_table
from payforge.llm.hashing import RangeHashes, mix64, slices, text_bytes
from payforge.llm.memory import releasing
from payforge.llm.suffix_array import packed_words, share_prefix, suffix_array

#: Length of the strings whose repeats are removed, and of the grams that anchors are chosen from, in bytes.
LENGTH, GRAM = 50, 20
_GRAMS = LENGTH - GRAM + 1  # in a string; also the most strings in a segment
#: Text in a block of documents, and buckets per block.  A bucket gets a message from every block, so a much larger
#: corpus takes larger blocks.
BLOCK_BYTES, BUCKETS_PER_BLOCK = 16 << 20, 8
SLICE_BYTES = 1 << 20
_LAST = np.iinfo(np.int64).max


class Segments:
    """All strings of a block of documents, cut where the anchor changes.

    Rows are put in the order of their id, so the first of equal segments is in
    the smallest document.
    """

    def __init__(self, rows: pa.Table):
        ids = rows["_id"].fill_null(_LAST).to_numpy()
        self.order = np.argsort(ids, kind="stable")
        self.ids = ids[self.order]
        self.data, self.starts = text_bytes(rows["_text"].combine_chunks().take(pa.array(self.order)))
        parts = [self._cut(i, j) for i, j in slices(self.starts, SLICE_BYTES)]
        self.at, self.count, self.anchor, self.content = map(np.concatenate, zip(*parts))
        self.id = self.ids[np.searchsorted(self.starts, self.at, side="right") - 1]

    def _cut(self, i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, number of strings, anchor hash and content hash of each segment in a range of rows."""
        data, starts = self.data[self.starts[i] : self.starts[j]], self.starts[i : j + 1] - self.starts[i]
        if len(data) < LENGTH:
            return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
        hashes = RangeHashes(data)
        grams = hashes.every(GRAM)
        # The least hash, and of equal ones the first: the position is in the low bits.
        bits = np.uint64(int(len(grams)).bit_length())
        least = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
        span = 1
        while 2 * span <= _GRAMS:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < _GRAMS:
            least = np.minimum(least[: span - _GRAMS], least[_GRAMS - span :])
        anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

        inside = np.ones(len(anchor) + 1, dtype=np.int8)  # whether the string from here lies in one document
        ends = starts[1:-1]
        change = np.zeros(len(anchor) + LENGTH + 1, dtype=np.int32)
        np.add.at(change, np.maximum(ends - LENGTH + 1, 0), 1)
        np.add.at(change, ends, -1)
        inside[:-1] = np.cumsum(change[: len(anchor)]) == 0
        inside[-1] = 0
        new = np.concatenate(([True], anchor[1:] != anchor[:-1], [True]))
        new[1:] |= inside[1:] != inside[:-1]
        cut = np.flatnonzero(new)
        at, count = cut[:-1], np.diff(cut)
        full = inside[at] == 1
        at, count = at[full], count[full]
        return at + self.starts[i], count, grams[anchor[at]], hashes.of(at, at + count + LENGTH - 1)


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive parts of an array as binary values."""
    held = np.ascontiguousarray(values)
    sizes = pa.py_buffer((bounds * held.itemsize).astype(np.int64))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, sizes, pa.py_buffer(held)]).cast(pa.binary())


def _unpacked(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed arrays, and the row that each is from."""
    data, starts = text_bytes(column)
    values = np.frombuffer(data.tobytes(), dtype=dtype)
    return values, np.repeat(np.arange(len(starts) - 1), np.diff(starts) // values.itemsize)


def _by_bucket(bucket: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that occur, and where each begins in the sorted array `bucket`."""
    bounds = np.searchsorted(bucket, np.arange(buckets + 1))
    held = np.flatnonzero(np.diff(bounds))
    return held, np.append(bounds[held], len(bucket))


def _copy(data: np.ndarray, at: np.ndarray, lengths: np.ndarray, target: np.ndarray, to: np.ndarray) -> None:
    """Copy ranges of `data` to places in `target`, few at a time, as each byte takes several numbers meanwhile."""
    ends = np.concatenate(([0], np.cumsum(lengths)))
    for i, j in slices(ends, SLICE_BYTES):
        inner = np.arange(ends[j] - ends[i]) - np.repeat(ends[i:j] - ends[i], lengths[i:j])
        target[np.repeat(to[i:j], lengths[i:j]) + inner] = data[np.repeat(at[i:j], lengths[i:j]) + inner]


class _Exchange:
    """The steps of the module's description, for a number of buckets."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def place(self, anchor: np.ndarray) -> np.ndarray:
        """An anchor's bucket above 32 bits of its hash, which is mixed anew because anchors have low hashes."""
        anchor = mix64(anchor)
        bucket = ((anchor >> np.uint64(32)) * np.uint64(self.buckets)) >> np.uint64(32)
        return (bucket << np.uint64(32)) | (anchor & np.uint64(0xFFFFFFFF))

    @releasing
    def anchors(self, rows: pa.Table) -> pa.Table:
        """A block's distinct anchors by bucket; those in two documents or more are listed twice."""
        s = Segments(rows)
        place = self.place(s.anchor)
        order = np.argsort(place, kind="stable")
        place, ids = place[order], s.id[order]
        begin = np.flatnonzero(np.concatenate((np.ones(min(1, len(place)), dtype=bool), place[1:] != place[:-1])))
        last = np.append(begin[1:], len(place))[: len(begin)] - 1
        place = np.repeat(place[begin], 1 + (ids[begin] != ids[last]))
        held, bounds = _by_bucket((place >> np.uint64(32)).astype(np.int64), self.buckets)
        block = np.full(len(held), rows["_block"][0].as_py())
        return pa.table({"bucket": held, "block": block, "codes": _packed(place.astype(np.uint32), bounds)})

    @releasing
    def repeated(self, rows: pa.Table) -> pa.Table:
        """Tells every block which of its anchors occur in other documents too."""
        codes, row = _unpacked(rows["codes"], np.uint32)
        order = np.argsort(codes, kind="stable")
        ranked = codes[order]
        twice = np.zeros(len(codes) + 1, dtype=bool)
        twice[1:-1] = ranked[1:] == ranked[:-1]
        again = np.zeros(len(codes), dtype=bool)
        again[order] = twice[:-1] | twice[1:]
        bounds = np.searchsorted(row[again], np.arange(len(rows) + 1))
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "codes": _packed(codes[again], bounds)})

    @releasing
    def segments(self, rows: pa.Table, known: pa.Table) -> pa.Table:
        """One copy of each segment with a repeated anchor, by bucket: text, number of strings, smallest document."""
        names = ["bucket", "block", "text", "count", "ids"]
        if not len(rows) or not len(known):
            return pa.table({n: pa.array([], t) for n, t in zip(names, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))})
        s = Segments(rows)
        codes, row = _unpacked(known["codes"], np.uint32)
        wanted = np.unique((known["bucket"].to_numpy()[row].astype(np.uint64) << np.uint64(32)) | codes)
        place = self.place(s.anchor)
        some = np.flatnonzero(_within(place, wanted))
        _, first = np.unique(s.content[some], return_index=True)
        chosen = some[first]
        chosen = chosen[np.argsort(place[chosen], kind="stable")]
        held, bounds = _by_bucket((place[chosen] >> np.uint64(32)).astype(np.int64), self.buckets)
        lengths = s.count[chosen] + LENGTH - 1
        ends = np.concatenate(([0], np.cumsum(lengths)))
        text = np.empty(ends[-1], dtype=np.uint8)
        _copy(s.data, s.at[chosen], lengths, text, ends[:-1])
        block = np.full(len(held), rows["_block"][0].as_py())
        packed = (_packed(text, ends[bounds]), _packed(s.count[chosen].astype(np.uint8), bounds), _packed(s.id[chosen], bounds))
        return pa.table(dict(zip(names, (held, block, *packed))))

    @releasing
    def earlier(self, rows: pa.Table) -> pa.Table:
        """Tells every block which strings of its segments also start in a smaller document.

        Equal segments are sorted once.  `hits` has a bit per string.
        """
        data, _ = text_bytes(rows["text"])
        count, row = _unpacked(rows["count"], np.uint8)
        ids, _ = _unpacked(rows["ids"], np.int64)
        count = count.astype(np.int64)
        ends = np.concatenate(([0], np.cumsum(count + LENGTH - 1)))
        parts = [RangeHashes(data[ends[i] : ends[j]]).of(ends[i:j] - ends[i], ends[i + 1 : j + 1] - ends[i]) for i, j in slices(ends, SLICE_BYTES)]
        content = np.concatenate(parts)
        _, first, same = np.unique(content, return_index=True, return_inverse=True)
        least = np.full(len(first), _LAST)
        np.minimum.at(least, same, ids)

        # The distinct segments side by side, a 0 around each; UTF-8 has no byte 255, so bytes can move up by one.
        lengths = count[first] + LENGTH - 1
        begin = np.cumsum(lengths + 1) - lengths
        text = np.zeros(begin[-1] + lengths[-1] + 1, dtype=np.uint8)
        _copy(data + np.uint8(1), ends[first], lengths, text, begin)
        owner = np.full(len(text), -1, dtype=np.int32)  # the segment, where a whole string begins
        strings = count[first]
        owner[np.repeat((begin - np.cumsum(strings) + strings).astype(np.int32), strings) + np.arange(strings.sum(), dtype=np.int32)] = np.repeat(
            np.arange(len(first), dtype=np.int32), strings
        )
        order = suffix_array(text, LENGTH)
        order = order[owner[order] >= 0]
        words = packed_words(text)
        group = np.flatnonzero(np.concatenate(([True], ~share_prefix(words, order[:-1], order[1:], LENGTH))))
        smallest = np.minimum.reduceat(least[owner[order]], group)
        where = np.empty(len(text), dtype=np.int64)
        where[order] = np.repeat(smallest, np.diff(np.append(group, len(order))))

        start = np.cumsum(count) - count
        offset = np.arange(count.sum()) - np.repeat(start, count)
        hit = where[np.repeat(begin[same], count) + offset] < np.repeat(ids, count)
        hits = np.add.reduceat(np.where(hit, np.left_shift(1, offset), 0), start).astype(np.uint32)
        some = hits > 0
        bounds = np.searchsorted(row[some], np.arange(len(rows) + 1))
        return pa.table({"block": rows["block"], "content": _packed(content[some], bounds), "hits": _packed(hits[some], bounds)})


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def repeated_bytes(s: Segments, hits: pa.Table) -> np.ndarray:
    """Which bytes of a block to remove."""
    mask = np.zeros(len(s.at), dtype=np.int64)
    content, _ = _unpacked(hits["content"], np.uint64)
    if len(content):
        order = np.argsort(content)
        content, bits = content[order], _unpacked(hits["hits"], np.uint32)[0][order]
        k = np.minimum(np.searchsorted(content, s.content), len(content) - 1)
        mask = np.where(content[k] == s.content, bits[k], 0).astype(np.int64)
    _, first, same = np.unique(s.content, return_index=True, return_inverse=True)
    mask[s.id[first][same] < s.id] = (1 << _GRAMS) - 1  # the block itself has the segment in a smaller document
    some = np.flatnonzero(mask)
    at, mask, count = s.at[some], mask[some], s.count[some]
    change = np.zeros(len(s.data) + 1, dtype=np.int8)  # at most 50 strings cover a byte
    for k in range(_GRAMS):  # the k-th string of every segment; no two segments have the same string
        begin = at[(k < count) & ((mask >> k) & 1).astype(bool)] + k
        change[begin] += 1
        change[begin + LENGTH] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) > 0


REPORT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _report(data: np.ndarray, starts: np.ndarray, gone: np.ndarray) -> dict[str, pa.Array]:
    edge = np.concatenate(([False], gone[:-1]))
    edge[starts[:-1][starts[:-1] < len(edge)]] = False
    removed, spans = (np.concatenate(([0], np.cumsum(x))) for x in (gone, gone & ~edge))
    kept, at = data[~gone], starts - removed[starts]
    digests = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])]
    return {
        "n_bytes": pa.array(np.diff(starts)), "n_removed": pa.array(np.diff(removed[starts])),
        "n_spans": pa.array(np.diff(spans[starts])), "kept_sha256": pa.array(digests, pa.string()),
    }


def _remaining(data: np.ndarray, starts: np.ndarray, gone: np.ndarray) -> dict[str, pa.Array]:
    """The texts without the removed bytes and what is left of characters that these cut."""
    character = np.cumsum((data & 0xC0) != 0x80)
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[character[gone]] = True
    kept = ~cut[character]
    return {"remaining": _packed(data[kept], np.concatenate(([0], np.cumsum(kept)))[starts]).cast(pa.string())}


def _without_repeats(
    documents: DataFrame, result: Callable[[np.ndarray, np.ndarray, np.ndarray], dict[str, pa.Array]], columns: str, key: str, text: str
) -> DataFrame:
    """`documents` as a struct `_row` without its text, with the columns that `result` makes."""
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    steps = _Exchange(blocks * BUCKETS_PER_BLOCK)
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text])
    # The texts are dealt out once: the plan has this exchange three times, and Spark runs it for the first.
    dealt = documents.select(
        F.pmod(F.xxhash64(key), F.lit(blocks)).alias("_block"), F.col(key).cast("long").alias("_id"),
        F.col(text).cast("binary").alias("_text"), others.alias("_row"),
    ).repartition(blocks, "_block")
    by_block = dealt.groupBy("_block")

    @releasing
    def cut(rows: pa.Table, hits: pa.Table) -> pa.Table:
        if not len(rows):
            return None
        s = Segments(rows)
        gone, parts = repeated_bytes(s, hits), []
        for i, j in slices(s.starts, SLICE_BYTES):
            a, b = s.starts[i], s.starts[j]
            made = result(s.data[a:b], s.starts[i : j + 1] - a, gone[a:b])
            parts.append(pa.table({"_row": rows["_row"].take(pa.array(s.order[i:j])), **made}))
        return pa.concat_tables(parts)

    made = T.StructType([dealt.schema["_row"], *T.StructType.fromDDL(columns)])
    anchors = by_block.applyInArrow(lambda rows: steps.anchors(rows), "bucket long, block long, codes binary")
    known = anchors.groupBy("bucket").applyInArrow(lambda rows: steps.repeated(rows), "block long, bucket long, codes binary")
    segments = by_block.cogroup(known.groupBy("block")).applyInArrow(
        lambda rows, known: steps.segments(rows, known), "bucket long, block long, text binary, count binary, ids binary"
    )
    hits = segments.groupBy("bucket").applyInArrow(lambda rows: steps.earlier(rows), "block long, content binary, hits binary")
    return by_block.cogroup(hits.groupBy("block")).applyInArrow(lambda rows, hits: cut(rows, hits), made)


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`documents` with repeated strings removed from the text; a character goes as a whole, and null becomes empty.

    Rows that repeat a key count as one document, those with a null key as the
    last one.
    """
    cut = _without_repeats(documents, _remaining, "remaining string", key, text)
    return cut.select(*[F.col("remaining").alias(c) if c == text else F.col(f"_row.`{c}`") for c in documents.columns])


def repeat_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes, removed bytes, removed runs and the SHA-256 of what remains, for every document."""
    documents = documents.select(key, text)
    return _without_repeats(documents, _report, REPORT, key, text).select(f"_row.{key}", *[c.split()[0] for c in REPORT.split(", ")])


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated strings leaves of every document."""
    return repeat_report(read_table(spark, folder, "documents"))
