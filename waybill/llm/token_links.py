"""Alignment of two tokenizers over a corpus: which of their tokens stand for the same text.

Both tokenizers cut a text at places of their own.  Where both cut, the text falls into groups, and
the tokens of a group are linked, each of the first tokenizer with each of the second.  A link counts for much
if many documents have it, so every pair of ids gets the number of documents that hold it.

That number comes from an inverted index.  Documents are dealt with in blocks of up to
``BLOCK``.  For each pair, a block stores the set of documents that hold it as bitmaps of 64-bit words, of
which only those with a bit are kept, one bitmap for each binary digit (plane) of the number
of links.  The planes ORed together and counted give the number of documents; weighted by two to the power of
their digit they give links.  The counts then go back along the same postings to the documents.

Neither tokenizer joins what a single space separates, so alignment is worked out once for each distinct word with its
space.  Special tokens' names in texts are plain text.  A text has no tokens if it is null or empty, or if
the tokens of either side do not spell it exactly; all its numbers are 0.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import read_table, stored
from waybill.llm.tokens import byte_letters, gather, tokenizer_file

BLOCK = 4096  # documents
BLOCK_WORDS = 250_000
MAX_WORDS = 600_000  # distinct ones that a task remembers
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Strings:
    """Byte strings by number, kept in one array."""

    def __init__(self, strings: list[bytes]):
        self.pool = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, numbers: np.ndarray) -> np.ndarray:
        return gather(self.pool, self.starts[numbers], self.lengths[numbers])


class Side:
    """One tokenizer: the bytes of each id, and the ids of words with a space before them."""

    def __init__(self, strings: dict[int, bytes], encode: Callable[[list[str]], list[list[int]]]):
        self.bytes = Strings([strings.get(i, b"") for i in range(max(strings) + 1)])
        self.encode = encode


def byte_level_side(path: str) -> Side:
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    special, letters = {t.content for t in tokenizer.get_added_tokens_decoder().values()}, byte_letters()
    strings = {i: w.encode() if w in special else bytes(letters[c] for c in w) for w, i in tokenizer.get_vocab().items()}
    return Side(strings, lambda words: [e.ids for e in tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False)])


def piece_side(path: str) -> Side:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    piece = model.id_to_piece
    strings = {i: bytes([int(piece(i)[3:5], 16)]) if model.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())}
    return Side(strings, lambda words: model.encode(words, num_threads=1))


class Tokens(NamedTuple):
    """Tokens of many words in a row, with the word that each belongs to."""

    ids: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, side: Side, words: list[str]) -> Tokens:
        found = side.encode(words)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return cls(np.fromiter(chain.from_iterable(found), np.int64, lengths.sum()), np.repeat(np.arange(len(found)), lengths))

    def spell(self, side: Side, bodies: Strings) -> np.ndarray:
        """Which of the words these tokens spell exactly."""
        sizes = side.bytes.lengths[self.ids]
        right = np.bincount(self.word, sizes, len(bodies.lengths)) == bodies.lengths
        mine = self.ids[right[self.word]]
        wanted = np.flatnonzero(right)
        differ = side.bytes.join(mine) != bodies.join(wanted)
        right[np.repeat(wanted, bodies.lengths[wanted])[differ]] = False
        return right


class Words:
    """Aligned words: their counts, their groups as text, and linked pairs with multiplicities."""

    def __init__(self, first: Side, second: Side):
        self.sides = first, second
        self.decimals = Strings([b"%d," % i for i in range(max(len(first.bytes.lengths), len(second.bytes.lengths)))])
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.counts = np.zeros((0, len(COUNTS)), np.int64)  # all 0 for words that are not spelled exactly
        self.pairs, self.times, self.text = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint8)
        self.pair_starts, self.pair_lengths, self.text_starts, self.text_lengths = (np.zeros(0, np.int64) for _ in range(4))

    def learn(self, words: list[str]) -> None:
        """Align new words, all at once: the tokens of all are laid end to end, so that the bytes
        at which they end are the same for both sides."""
        first, second = self.sides
        a, b = Tokens.of(first, words), Tokens.of(second, words)
        bodies = Strings([b" " + w.encode("utf-8") for w in words])
        right = a.spell(first, bodies) & b.spell(second, bodies)
        a, b = (Tokens(t.ids[right[t.word]], t.word[right[t.word]]) for t in (a, b))
        ends = [np.cumsum(side.bytes.lengths[t.ids]) for side, t in ((first, a), (second, b))]
        cuts = np.intersect1d(*ends, assume_unique=True)
        group_a, group_b = (np.searchsorted(cuts, e) for e in ends)
        size_a, size_b = (np.bincount(g, minlength=len(cuts)) for g in (group_a, group_b))
        begin_a, begin_b = np.cumsum(size_a) - size_a, np.cumsum(size_b) - size_b
        word, links = a.word[begin_a], size_a * size_b

        # Every first token of a group with every second one.
        group = np.repeat(np.arange(len(cuts)), links)
        i, j = np.divmod(np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links), size_b[group])
        vocabulary = len(first.bytes.lengths), len(second.bytes.lengths)
        keys = np.ravel_multi_index((word[group], a.ids[begin_a[group] + i], b.ids[begin_b[group] + j]), (len(words), *vocabulary))
        keys, times = np.unique(keys, return_counts=True)
        pair_word, pair_a, pair_b = np.unravel_index(keys, (len(words), *vocabulary))

        # The groups as text: ids with a comma behind each, which gives way to the mark at a side's end.
        sides = np.concatenate((group_a * 2, group_b * 2 + 1))
        order = np.argsort(sides, kind="stable")
        sides, ids, owner = sides[order], np.concatenate((a.ids, b.ids))[order], np.concatenate((a.word, b.word))[order]
        text, written = self.decimals.join(ids), self.decimals.lengths[ids]
        last = np.append(sides[1:] != sides[:-1], True)[: len(sides)]
        text[np.cumsum(written)[last] - 1] = np.where(sides[last] % 2, ord(";"), ord("|"))

        count = lambda of, weights=None: np.bincount(of, weights, len(words)).astype(np.int64)
        starts = lambda lengths, pool: len(pool) + np.cumsum(lengths) - lengths
        pair_lengths, text_lengths = count(pair_word), count(owner, written)
        self.pair_starts = np.concatenate((self.pair_starts, starts(pair_lengths, self.pairs)))
        self.text_starts = np.concatenate((self.text_starts, starts(text_lengths, self.text)))
        self.pair_lengths, self.text_lengths = np.concatenate((self.pair_lengths, pair_lengths)), np.concatenate((self.text_lengths, text_lengths))
        self.counts = np.concatenate((self.counts, np.stack((count(a.word), count(b.word), count(word), count(word, links)), axis=1)))
        self.pairs, self.times = np.concatenate((self.pairs, pair_a << 32 | pair_b)), np.concatenate((self.times, times))
        self.text = np.concatenate((self.text, text))
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))


@lru_cache(maxsize=1)
def words_for(first: str, second: str) -> Words:
    return Words(byte_level_side(first), piece_side(second))


def postings(slots: np.ndarray, numbers: np.ndarray, words: Words) -> pa.RecordBatch:
    """The index of one block: for each pair the words of its bitmaps that have a bit.

    ``numbers`` are the words of the documents in ``slots``.  ``at`` is plane * 64 + place of the
    64-bit word in the bitmap."""
    both, times = np.unique(numbers * BLOCK + slots, return_counts=True)
    numbers, slots = np.divmod(both, BLOCK)
    lengths = words.pair_lengths[numbers]
    pairs = gather(words.pairs, words.pair_starts[numbers], lengths)
    links = gather(words.times, words.pair_starts[numbers], lengths) * np.repeat(times, lengths)
    known, pair = np.unique(pairs, return_inverse=True)
    # All words of a document that have a pair add up to its links.
    keys, where = np.unique(pair * BLOCK + np.repeat(slots, lengths), return_inverse=True)
    links = np.bincount(where, links, len(keys)).astype(np.int64)
    bitmap_words, bits = [], []
    for plane in range(int(links.max(initial=0)).bit_length()):
        held = keys[(links >> plane) & 1 == 1]
        place, begins = np.unique(held >> 6, return_index=True)  # 64 documents of one pair
        pair_of, word = np.divmod(place, BLOCK >> 6)
        bitmap_words.append(np.stack((pair_of, np.full_like(word, plane), word)))
        bits.append(np.bitwise_or.reduceat(np.uint64(1) << (held & 63).astype(np.uint64), begins))
    pair_of, plane, word = np.concatenate(bitmap_words, axis=1) if bits else np.zeros((3, 0), np.int64)
    order = np.lexsort((plane, word, pair_of))
    pair_of, plane, word, bits = pair_of[order], plane[order], word[order], np.concatenate(bits)[order] if bits else np.zeros(0, np.uint64)
    # The planes of a word ORed give the documents that hold the pair.
    _, begins = np.unique(pair_of * (BLOCK >> 6) + word, return_index=True)
    held = np.bitwise_count(np.bitwise_or.reduceat(bits, begins)) if len(bits) else np.zeros(0)
    documents = np.bincount(pair_of[begins], held, len(known)).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(np.bincount(pair_of, minlength=len(known))))).astype(np.int32)
    lists = [pa.ListArray.from_arrays(ends, v) for v in ((plane * (BLOCK >> 6) + word).astype(np.int32), bits.view(np.int64))]
    return pa.RecordBatch.from_arrays([pa.array(known), pa.array(documents), *lists], ["pair", "documents", "at", "bits"])


def _index(first: str, second: str, schema: pa.Schema):
    """Rows of two kinds: each document with its counts, and each block's postings."""

    def rows(n: int, columns: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)

    def indexed(ids: list, texts: list[list[str]], block: int) -> Iterator[pa.RecordBatch]:
        words = words_for(first, second)
        new = {w for own in texts for w in own if w not in words.number}
        if len(words.number) + len(new) > MAX_WORDS:
            words.clear()
            new = {w for own in texts for w in own}
        if new:
            words.learn(list(new))
        numbers, counts, digests = [], np.zeros((len(ids), len(COUNTS)), np.int64), []
        for i, own in enumerate(texts):
            found = np.fromiter(map(words.number.__getitem__, own), np.int64, len(own))
            if not words.counts[found, 0].all():
                found = found[:0]
            counts[i] = words.counts[found].sum(axis=0)
            text = gather(words.text, words.text_starts[found], words.text_lengths[found])[:-1]
            digests.append(hashlib.sha256(text).hexdigest() if len(text) else "")
            numbers.append(found)
        same = lambda n: {"block": pa.array(np.full(n, block))}
        own = {"doc_id": pa.array(ids, schema.field("doc_id").type), "slot": pa.array(np.arange(len(ids), dtype=np.int32)), "groups_sha256": pa.array(digests)}
        yield rows(len(ids), {**same(len(ids)), **own, **{c: pa.array(v) for c, v in zip(COUNTS, counts.T.copy())}})
        held = postings(np.repeat(np.arange(len(ids)), [len(n) for n in numbers]), np.concatenate(numbers), words)
        yield rows(len(held), {**same(len(held)), **dict(zip(held.schema.names, held.columns))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block's number is unique: its upper bits are those of the task.
        block, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = text.as_py()
                own = BETWEEN.split(body) if body else []
                if ids and (len(ids) == BLOCK or size + len(own) > BLOCK_WORDS):
                    yield from indexed(ids, texts, block)
                    block, ids, texts, size = block + 1, [], [], 0
                ids.append(doc_id)
                texts.append(own)
                size += len(own)
        if ids:
            yield from indexed(ids, texts, block)

    return run


def _scores(table: pa.Table) -> pa.Table:
    """What the pairs' counts add up to in each document of a block."""
    at, bits = table["at"].combine_chunks(), table["bits"].combine_chunks()
    lengths = at.value_lengths().to_numpy()
    at, bits = at.flatten().to_numpy(), bits.flatten().to_numpy()
    plane, word = np.divmod(at, BLOCK >> 6)
    row, bit = np.nonzero(np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    links, slots = (1 << plane.astype(np.int64))[row], word[row] * 64 + bit
    posting = np.repeat(np.arange(len(lengths)), lengths)[row]
    total, best = np.zeros(BLOCK, np.int64), np.zeros(BLOCK, np.int64)
    np.add.at(total, slots, links * table["count"].to_numpy()[posting])
    np.add.at(best, slots, links * table["is_best"].to_numpy()[posting])
    held = np.flatnonzero(total)
    block = pa.array(np.full(len(held), table["block"][0].as_py()))
    return pa.table({"in_block": block, "in_slot": pa.array(held, pa.int32()), "n_best": best[held], "count_sum": total[held]})


def link_tokenizers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", first: str | None = None, second: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(documents, pairs)``.

    ``documents``: ids of each side, groups, links, links to the best partner of their first id (``n_best``), the
    sum of their pairs' counts (``count_sum``) and a digest of the groups.  ``pairs``: ``(a, b, documents, is_best)``
    for every linked pair of ids."""
    first, second = first or tokenizer_file("byte_bpe_50k.json"), second or tokenizer_file("piece_bpe_32k.model")
    id_field = docs.select(F.col(doc_id).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    ddl = f"doc_id {id_field}, block BIGINT, slot INT, {', '.join(f'{c} BIGINT' for c in COUNTS)}, groups_sha256 STRING, pair BIGINT, documents BIGINT, at ARRAY<INT>, bits ARRAY<BIGINT>"
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(ddl))
    index = stored(docs.select(doc_id, text).mapInArrow(_index(first, second, schema), ddl), "token-links")
    held = index.where("pair IS NOT NULL").select("block", "pair", "documents", "at", "bits")
    counts = held.groupBy("pair").agg(F.sum("documents").alias("count")).withColumn("a", F.shiftright("pair", 32))
    best = counts.groupBy(F.col("a").alias("of")).agg(F.max("count").alias("most"))
    counted = counts.join(best, F.col("a") == F.col("of")).select(F.col("pair").alias("counted"), "a", "count", (F.col("count") == F.col("most")).alias("is_best"))
    scored = held.join(counted, F.col("pair") == F.col("counted")).select("block", "at", "bits", "count", "is_best")
    scores = scored.groupBy("block").applyInArrow(_scores, "in_block BIGINT, in_slot INT, n_best BIGINT, count_sum BIGINT")
    rows = index.where("slot IS NOT NULL").join(scores, (F.col("block") == F.col("in_block")) & (F.col("slot") == F.col("in_slot")), "left")
    none = F.lit(0).cast("long")
    documents = rows.select("doc_id", *COUNTS, F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
    return documents, counted.select("a", F.col("counted").bitwiseAND(0xFFFFFFFF).alias("b"), F.col("count").alias("documents"), "is_best")


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    return link_tokenizers(read_table(spark, root, "documents"))[0]
