"""Benchmark questions in a corpus, re-parameterised ones included.

A question is easily reused with other numbers, names or units.  So texts are compared
as templates: those three become typed placeholders (several in a row become one) and
all other words lose punctuation.  Every capitalised word counts as a name, as one that
opens a sentence may be one.

1. All 8-token template windows of a document are looked up among those of the
   benchmark, so a few changed words leave enough to find an item by.  Items with a shorter
   template are looked up whole, word for word: other numbers or names in so few words
   make another question.  Items of under five words are phrases that any text may
   have, no evidence of a leak, and are left out.
2. The documents found are laid against the items they share a window with.  Words may
   have been put in or left out, so the matching stretches are added up in order.  An
   item has leaked if most of its template is there, and its slots were filled
   consistently: what was one value in the item is one value in the document.

The lookup is a plain join on the window hash: the benchmark's side is broadcast if
Spark finds it small enough and shuffled if not.  Null and empty texts hold nothing and
leak nothing; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import read_table, stored, text_id
from waybill.llm.hashing import mix, window_hashes, word_bounds, word_hashes

WINDOW = 8
MIN_SHARE = 0.7  # of an item's template tokens
MIN_PLAIN = 6  # tokens found that are no placeholders, or open a sentence unchanged
MIN_WORDS = 5  # of an item with a short template
JUMP = 2  # matching tokens that a stretch at another offset has to outweigh
# Units of measure and currencies that may follow a number.
UNITS = """
mm cm dm m km in inch inches ft foot feet yd yard yards mi mile miles
mg g kg t lb lbs oz ounce ounces pound pounds gram grams kilogram kilograms ton tons tonnes
ml cl l liter liters litre litres gallon gallons cup cups
s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
usd eur gbp dollar dollars euro euros cent cents percent degree degrees c f k
kmh mph w kw kwh v a hz j kj cal kcal mb gb tb
""".split()

NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))
_BREAKS = np.ones(256, dtype=bool)
_BREAKS[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = False


def _hashes(words: list[str]) -> np.ndarray:
    return word_hashes(*word_bounds(" ".join(words).encode(), _BREAKS))


_UNITS = _hashes(UNITS)


def template(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """``(tokens, values)``: the template's tokens and, for each, the hash of the
    words it stands for."""
    text = text or ""
    data, small = text.encode("utf-8", "surrogatepass"), text.lower().encode("utf-8", "surrogatepass")
    if len(small) != len(data):  # a letter whose small form is of another length
        small = data.lower()
    raw, starts, ends = word_bounds(data, _BREAKS)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
    lowered = np.frombuffer(small, dtype=np.uint8)
    values = word_hashes(lowered, starts, ends)
    first = raw[starts]
    number = (first >= 48) & (first <= 57)
    second = np.minimum(starts + 1, ends - 1)
    capital = (first != lowered[starts]) | (raw[second] != lowered[second])
    unit = np.concatenate(([False], number[:-1])) & np.isin(values, _UNITS)
    tokens = np.where(number, NUMBER, np.where(unit, UNIT, np.where(capital, NAME, values)))
    heads = np.concatenate(([True], (tokens[1:] != tokens[:-1]) | (tokens[1:] > UNIT)))
    at = np.flatnonzero(heads)
    return tokens[at], np.add.reduceat(mix(values), at)


def words_of(text: str | None) -> np.ndarray:
    """The hashes of all words in small letters."""
    return word_hashes(*word_bounds((text or "").lower().encode("utf-8", "surrogatepass"), _BREAKS))


def whole(words: np.ndarray, size: int) -> np.ndarray:
    """Every ``size`` words in a row; unlike any window of a template."""
    return mix(window_hashes(words, size) ^ np.uint64(size))


def is_short(tokens: np.ndarray) -> bool:
    return len(tokens) < WINDOW


def _anchors(sizes: list[int]):
    """The windows of each text, and its words in a row by the ``sizes`` of short items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = text.as_py()
                windows = [window_hashes(template(body)[0], WINDOW)]
                if sizes:
                    words = words_of(body)
                    windows += [whole(words, size) for size in sizes]
                found = np.unique(np.concatenate(windows))
                if len(found):
                    ids.append(np.full(len(found), key, dtype=np.int64))
                    hashes.append(found.view(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (ids, hashes)], ["text_id", "window"])

    return run


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows to find an item by; ``size`` is the number of words of a short one."""
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            tokens, words = template(text.as_py())[0], words_of(text.as_py())
            short = is_short(tokens)
            found = np.unique(window_hashes(tokens, WINDOW)) if not short else whole(words, len(words)) if len(words) >= MIN_WORDS else tokens[:0]
            if len(found):
                columns = np.full(len(found), key, dtype=np.int64), found.view(np.int64), np.full(len(found), len(words) if short else 0, dtype=np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_text_id", "window", "size"])


def aligned(document: np.ndarray, item: np.ndarray, shift: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the document and in the item of the tokens that match, in order, at
    offsets up to ``reach`` from ``shift``; the best sum of stretches, less ``JUMP``
    for each change of the offset."""
    width = 2 * reach + 1
    places = np.arange(len(item))[:, None] + shift - reach + np.arange(width)
    inside = (places >= 0) & (places < len(document))
    same = inside & (document[np.clip(places, 0, len(document) - 1)] == item[:, None])
    total = np.zeros((len(item), width), dtype=np.int64)
    total[0] = same[0]
    # Where the path came from, as item token * width + offset.
    source = np.full((len(item), width), -1, dtype=np.int64)
    columns, low = np.arange(width), -(len(item) + JUMP + 1)
    skipped, skipped_at = np.full(width, low), np.full(width, -1)
    for i in range(1, len(item)):
        best, at = total[i - 1].copy(), (i - 1) * width + columns
        # Words put in: the offset grows.
        top = np.maximum.accumulate(total[i - 1])
        first = np.maximum.accumulate(np.where(total[i - 1] == top, columns, 0))
        more = top - JUMP > best
        best[more], at[more] = top[more] - JUMP, (i - 1) * width + first[more]
        # Words left out: the offset shrinks by the item's tokens passed over.
        if i > 1:
            fresh = total[i - 2] >= skipped
            skipped, skipped_at = np.where(fresh, total[i - 2], skipped), np.where(fresh, (i - 2) * width + columns, skipped_at)
            skipped, skipped_at = np.append(skipped[1:], low), np.append(skipped_at[1:], -1)
            more = skipped - JUMP > best
            best[more], at[more] = skipped[more] - JUMP, skipped_at[more]
        total[i], source[i] = best + same[i], at
    path, here = [], (len(item) - 1) * width + int(np.argmax(total[-1]))
    while here >= 0:
        path.append(here)
        here = int(source.flat[here])
    path = np.array(path[::-1])
    path = path[same.flat[path]]
    return places.flat[path], path // width


def overlap(document: tuple[np.ndarray, np.ndarray], item: tuple[np.ndarray, np.ndarray]) -> tuple[float, int] | None:
    """``(share, changed)`` if the item has leaked into the document: the share of
    its template found there, and the number of slots that were filled anew."""
    tokens, values = item
    theirs, ours = window_hashes(document[0], WINDOW), window_hashes(tokens, WINDOW)
    order = np.argsort(ours, kind="stable")
    low, high = np.searchsorted(ours[order], theirs), np.searchsorted(ours[order], theirs, "right")
    hits = np.flatnonzero(high > low)
    if not len(hits):
        return None
    shifts, times = np.unique(hits - order[low[hits]], return_counts=True)
    # As many words may have been put in as may be missing.
    reach = int((1 - MIN_SHARE) * len(tokens)) + 1
    best = None
    for shift in shifts[np.argsort(-times, kind="stable")]:
        there, here = aligned(document[0], tokens, int(shift), reach)
        share = len(here) / len(tokens)
        slots = tokens[here] <= UNIT
        old, new = values[here], document[1][there]
        plain = ~slots | ((tokens[here] == NAME) & (old == new))
        if share < MIN_SHARE or plain.sum() < MIN_PLAIN:
            continue
        # A name at either end may run on into the text around the item: it is not judged.
        inner = slots & ((tokens[here] != NAME) | ((here > 0) & (here < len(tokens) - 1)))
        changed = int((old != new)[inner].sum())
        if len(np.unique(np.stack([old[inner], new[inner]]), axis=1).T) == len(np.unique(old[inner])):
            found = (share, -changed)
            best = found if best is None else max(best, found)
            if best == (1.0, 0):
                break
    return None if best is None else (best[0], -best[1])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, key, body, items in zip(*(batch.column(i).to_pylist() for i in range(4))):
            document = template(body)
            for item in items:
                own = template(item["text"])
                if is_short(own[0]):
                    words = words_of(item["text"])
                    found = (1.0, 0) if np.isin(whole(words, len(words)), whole(words_of(body), len(words))).all() else None
                else:
                    found = overlap(document, own)
                if found:
                    rows.append((doc, key, item["item"], *found))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), (batch.schema.field(0).type, pa.int64(), batch.schema.field(3).type.value_type.field("item").type, pa.float64(), pa.int64()))],
                ["doc_id", "text_id", "item_id", "share", "changed_slots"],
            )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(doc_id, text_id, item_id, share, changed_slots)`` for every item found in
    a document; ``text_id`` tells rows of the same id apart."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_id(F.col(text)).alias("text_id"), F.col(text).alias("body"))
    items = benchmark.select(F.col(item_id).alias("item"), text_id(F.col(item_text)).alias("item_text_id"), F.col(item_text).alias("text")).distinct()
    index = stored(items.select("item_text_id", "text").mapInArrow(_item_windows, "item_text_id LONG, window LONG, size INT"), "benchmark-windows")
    # One number for each length of short items.
    sizes = sorted(row["size"] for row in index.where("size > 0").select("size").distinct().collect())
    anchors = texts.select("text_id", "body").mapInArrow(_anchors(sizes), "text_id LONG, window LONG")
    shared = stored(anchors.join(index, "window").select("text_id", "item_text_id").distinct(), "benchmark-candidates")
    found = shared.join(items, "item_text_id").groupBy(F.col("text_id").alias("_text_id")).agg(F.collect_list(F.struct("item", "text")).alias("items"))
    rows = texts.join(stored(found, "benchmark-items"), F.col("text_id") == F.col("_text_id")).select("doc_id", "text_id", "body", "items")
    kinds = {f.name: f.dataType.simpleString() for f in (*texts.schema, *items.schema)}
    return rows.mapInArrow(_verify, f"doc_id {kinds['doc_id']}, text_id LONG, item_id {kinds['item']}, share DOUBLE, changed_slots LONG")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", **columns) -> DataFrame:
    """The documents in which no benchmark item was found."""
    leaked = stored(benchmark_leaks(docs, benchmark, doc_id, text, **columns).select(F.col("text_id").alias("_text_id")).distinct(), "leaked-texts")
    return docs.join(leaked, text_id(F.col(text)) == F.col("_text_id"), "left_anti")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    found = benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "share", "changed_slots")
