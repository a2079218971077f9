"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full ones; what remains of them is packed with the
short documents.  How often each remaining length occurs is all that the plan depends on:

1. Combinations of few lengths that fill a sequence exactly are enumerated: copies of one length, and one
   other that fills up.
2. Non-negative least squares finds how often to use each, so that together they use up the
   histogram of lengths as well as possible.  The numbers are rounded to what there is.
3. Pieces left over are laid end to end, the longest first, and cut where a sequence is full.  The last
   sequence is cut into ones whose lengths are powers of two, which need no padding.

The plan is made on the driver from one number for each length, whatever the size of the corpus.  A piece finds
its place from its length and its rank among the pieces of that length, so no task sees more than its
own rows, and a length that many documents share is ranked in many tasks.

Ids are written as little-endian unsigned numbers of two bytes each, as training loaders read them from disk;
vocabularies of more than 65,536 ids need four.

Null texts count as empty; every document ends with the token ``end``, so each has a piece.  Columns of the
documents other than the id and the text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import read_table, stored
from waybill.llm.tokens import tokenizer_file, word_tokenizer
from waybill.operators.sequence import position_within_key

WINDOW = 4096
END = 2
TOGETHER = 2_000_000  # bytes of text tokenized at once
PIECE = ["doc_id", "doc_tokens", "start", "length", "ids"]


def combinations(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(length, copies, filler)`` of every combination of ``copies`` pieces of one length
    and a filler that fills a sequence; the filler is 0 if none is needed.

    ``counts`` has the number of pieces of each length up to the sequence's."""
    window = len(counts) - 1
    lengths = np.flatnonzero(counts)
    copies = window // lengths
    length = np.repeat(lengths, copies)
    number = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies) + 1
    filler = window - length * number
    # Two lengths of one piece each would come twice.
    wanted = ((filler == 0) | (counts[filler] > 0)) & ((number > 1) | (filler <= length))
    return length[wanted], number[wanted], filler[wanted]


def fit_repeats(counts: np.ndarray, length: np.ndarray, copies: np.ndarray, filler: np.ndarray, steps: int = 500) -> np.ndarray:
    """How often to use each combination: the non-negative numbers whose pieces come closest to
    ``counts`` in squares, by accelerated projected gradients."""
    size, target = len(counts), counts / max(counts.max(), 1)
    single = (filler > 0).astype(float)

    def pieces(x: np.ndarray) -> np.ndarray:
        return np.bincount(length, copies * x, size) + np.bincount(filler, single * x, size)

    def slopes(rest: np.ndarray) -> np.ndarray:
        return copies * rest[length] + single * rest[filler]

    # The greatest eigenvalue bounds the step.
    probe = np.ones(len(length))
    for _ in range(30):
        probe = slopes(pieces(probe))
        bound = np.linalg.norm(probe)
        probe /= max(bound, 1e-12)
    x = ahead = np.zeros(len(length))
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(ahead - slopes(pieces(ahead) - target) / (1.05 * bound), 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, x, momentum = new + (momentum - 1) / following * (new - x), new, following
    return x * max(counts.max(), 1)


class Plan:
    """Where the pieces of each length go.

    For each length there are stretches of ranks: ``first`` rank, pieces ``each`` sequence holds, number of the
    first ``sequence``, and ``offset`` in it.  Ranks from ``planned`` on are laid end to end from the
    token ``place`` on, counted from sequence ``tail``."""

    def __init__(self, counts: np.ndarray):
        self.window = window = len(counts) - 1
        left, stretches, used = counts.copy(), [], 0
        left[window] = 0
        if counts[window]:
            stretches.append((window, 0, 1, 0, 0))
            used = int(counts[window])
        length, copies, filler = combinations(left)
        if len(length):
            repeats = fit_repeats(left, length, copies, filler)
            for i in np.argsort(-repeats, kind="stable"):
                a, m, b = int(length[i]), int(copies[i]), int(filler[i])
                times = min(round(repeats[i]), int(left[a]) // m)
                times = min(times, int(left[b]) if a != b else int(left[a]) // (m + 1)) if b else times
                if times <= 0:
                    continue
                stretches.append((a, int(counts[a] - left[a]), m, used, 0))
                left[a] -= times * m
                if b:
                    stretches.append((b, int(counts[b] - left[b]), 1, used, m * a))
                    left[b] -= times
                used += times
        stretches.sort()
        self.length, self.first, self.each, self.sequence, self.offset = (np.array(c, dtype=np.int64) for c in (zip(*stretches) if stretches else [()] * 5))
        self.planned = counts - left
        self.planned[window] = counts[window]
        tokens = np.arange(window + 1, dtype=np.int64) * left
        self.place = np.cumsum(tokens[::-1])[::-1] - tokens  # longer ones come first
        self.tail, self.tokens = used, int(tokens.sum())

    def stretch(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The stretch that each rank of a length lies in."""
        own = len(self.length)
        order = np.lexsort((np.concatenate((self.first, ranks)), np.concatenate((self.length, lengths))))
        mine = order < own
        found = np.empty(len(order), dtype=np.int64)
        found[order] = np.cumsum(mine) - 1
        return found[own:]

    def cut(self, start: int, length: int) -> list[tuple[int, int, int, int]]:
        """The parts of a left-over piece that begins at token ``start`` of those laid end to
        end, as ``(skip, length, sequence, offset)``."""
        parts, at, end = [], start, start + length
        full = self.tokens // self.window
        while at < end:
            sequence, offset = divmod(at, self.window)
            limit, begins = self.window, 0
            if sequence == full:
                # The last sequence falls into powers of two, the greatest first.
                rest, number = self.tokens % self.window, 0
                while True:
                    power = 1 << (rest.bit_length() - 1)
                    if offset < begins + power:
                        limit = begins + power
                        break
                    begins, rest, number = begins + power, rest - power, number + 1
                sequence += number
            upto = min(end, at - offset + limit)
            parts.append((at - start, upto - at, self.tail + sequence, offset - begins))
            at = upto
        return parts


def _pieces(path: str, window: int, end: int, width: int):
    def cut(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        written, own = word_tokenizer(path)(texts)
        written, totals = np.insert(written, np.cumsum(own), end), own + 1
        number = -(-totals // window)
        owner = np.repeat(np.arange(len(totals)), number)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)) * window
        length = np.minimum(totals[owner] - start, window).astype(np.int32)
        if int(written.max()) >> 8 * width:
            raise ValueError(f"ids of this vocabulary need more than {width} bytes")
        ends = np.concatenate(([0], np.cumsum(length) * width)).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(written.astype(f"<u{width}"))])
        return pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), pa.array(totals[owner]), pa.array(start), pa.array(length), packed], PIECE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first = batch.column(1).fill_null(""), 0
            before = np.concatenate(([0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)))
            while first < len(texts):
                number = max(int(np.searchsorted(before, before[first] + TOGETHER, "right")) - 1 - first, 1)
                yield cut(batch.column(0).slice(first, number), texts.slice(first, number))
                first += number

    return run


def _places(plan: Plan):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece, lengths, ranks = batch.column(0).to_numpy(), batch.column(1).to_numpy().astype(np.int64), batch.column(2).to_numpy().astype(np.int64) - 1
            planned = ranks < plan.planned[lengths]
            at = plan.stretch(lengths[planned], ranks[planned])
            copy, slot = np.divmod(ranks[planned] - plan.first[at], plan.each[at])
            whole = np.stack((np.zeros_like(copy), lengths[planned], plan.sequence[at] + copy, plan.offset[at] + slot * lengths[planned]))
            rest = ~planned
            starts = plan.place[lengths[rest]] + (ranks[rest] - plan.planned[lengths[rest]]) * lengths[rest]
            parts = [plan.cut(int(s), int(n)) for s, n in zip(starts, lengths[rest])]
            owners = np.concatenate((piece[planned], np.repeat(piece[rest], [len(p) for p in parts])))
            columns = np.concatenate((whole, np.array([p for own in parts for p in own], dtype=np.int64).reshape(-1, 4).T), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (owners, *columns)], ["placed", "skip", "part", "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, window: int = WINDOW, end: int = END, id_bytes: int = 2) -> DataFrame:
    """Every piece of every document with its place: ``(doc_id, start, length, ids, doc_tokens,
    sequence_id, offset)``.  The pieces of a sequence fill it without a gap from offset 0."""
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    id_type = docs.schema[doc_id].dataType.simpleString()
    cut = docs.select(doc_id, text).mapInArrow(_pieces(path, window, end, id_bytes), f"doc_id {id_type}, doc_tokens BIGINT, start BIGINT, length INT, ids BINARY")
    # Stored, as the pieces' numbers must stay the same.
    pieces = stored(cut.withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    counts = np.zeros(window + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row for each length
        counts[row["length"]] = row["count"]
    # The upper bits of a piece's number are those of the task that wrote it.
    ranked = position_within_key(pieces.select("piece", "length"), "length", ["piece"], F.shiftright("piece", 33), "rank")
    places = ranked.mapInArrow(_places(Plan(counts)), "placed BIGINT, skip BIGINT, part BIGINT, sequence_id BIGINT, offset BIGINT")
    placed = pieces.join(places, F.col("piece") == F.col("placed"))
    return placed.select(
        "doc_id",
        (F.col("start") + F.col("skip")).alias("start"),
        F.col("part").alias("length"),
        F.substring("ids", (F.col("skip") * id_bytes + 1).cast("int"), (F.col("part") * id_bytes).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", "offset",
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``(sequence_id, ids)``; each fits in a row."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(np.frombuffer(ids, "<u2").astype("<u4")) for ids in batch.column("ids").to_pylist()]
        names = [n if n != "ids" else "ids_crc32" for n in batch.schema.names]
        yield pa.RecordBatch.from_arrays([c if n != "ids_crc32" else pa.array(sums, pa.int64()) for n, c in zip(names, batch.columns)], names)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents, with a checksum of their ids as numbers of four bytes."""
    pieces = pack_documents(read_table(spark, root, "documents"))
    columns = [f"{f.name} {f.dataType.simpleString()}" if f.name != "ids" else "ids_crc32 BIGINT" for f in pieces.schema]
    return pieces.mapInArrow(_checksums, ", ".join(columns))
