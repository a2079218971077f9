"""Personal data in texts: addresses, numbers and cards, found and redacted.

Strict patterns with a check (Luhn for cards, value ranges for IP addresses, digit counts
for phone numbers) find what is certainly personal data.  Wider patterns then propose
further spans in what is left: national phone numbers, cards with unusual separators,
obfuscated e-mail addresses, and strict matches that failed their check.  Boosted trees
score them by format and context.

The trees learn from the strict matches, which their check labels, and from the wider ones,
which are labelled by what they would be if plainly written: an address with its blanks and
brackets undone, a card with a valid check digit, a phone number with an area code rather
than a row of numbers.  The features hold none of these tests: they count digits and
separators and look at the words around a match.  All of them have few levels, so the whole corpus boils down to a small table of counts by feature values; the
trees are grown on that table and become one Spark expression.  For each kind of strict and
of wider matches the threshold is the least score above which the held-out matches are right
often enough.  Without such a score, or without wrong examples to tell the right ones from,
a kind adds nothing.

Only Spark functions touch the texts, and texts are not shuffled.  Offsets count code
points, ends are exclusive.  Null texts are empty, repeated rows give the same results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import held_out, read_table, unpack

KINDS = ("email", "ip", "card", "phone")
# No quantifier gives back what it took, and no match starts inside a run that was
# already tried, so that long runs of digits or letters take linear time.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]|@) ?[A-Za-z0-9-]++(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Za-z:.])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}([._/ -]{1,3})[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.])(?:\([0-9]{2,4}\)|[0-9]{2,4})[ ./-]{1,2}[0-9]{3,4}[ ./-][0-9]{3,4}(?![0-9A-Za-z])",
}
CUES = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|host|server|address|login",
    "card": "card|visa|credit|pay|debit",
    "phone": "phone|tel|call|fax|mobile|cell|contact",
}
COUNTER_CUES = "version|release|section|isbn|order|invoice|chapter|page|figure|serial|article"
FEATURES = ("pattern", "digits", "separators", "cue", "counter_cue", "glued")
# A blank on one side only of a bare @ or stop, as in prose.
UNEVEN = r"[^ )\]]@ | @[^ ]|[^ )\]]\. | \.[^ ]"
# An area code in brackets or after a 0, or three digits of which the first is no 0 or 1.
AREA = r"^(?:\(|0|[2-9][0-9]{2}[ ./-]{1,2}[0-9]{3}[ ./-][0-9]{4}$)"
CONTEXT = 24
ROUNDS, DEPTH, RATE = 20, 3, 0.4
MIN_PRECISION = 0.95
STEP = 256


def running(items: Column, merge) -> Column:
    """For each number its predecessors merged, from 0; in blocks to keep long arrays
    cheap."""
    total = lambda part: F.aggregate(part, F.lit(0), merge)
    block = lambda i: F.floor(i / STEP).cast("int")

    def merged(items: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), block(F.size(items))), lambda k: total(F.slice(items, k * STEP + 1, STEP)))
        bases = F.transform(F.array(blocks), lambda b: F.transform(b, lambda _, k: total(F.slice(b, 1, k))))[0]
        inside = lambda i: total(F.slice(items, block(i) * STEP + 1, i % STEP))
        return F.transform(F.array(bases), lambda b: F.transform(items, lambda _, i: merge(b[block(i)], inside(i))))[0]

    return F.transform(F.array(items), merged)[0]


def matches(text: Column, pattern: str) -> Column:
    """Array of ``(start, end, found)`` of a pattern's matches, leftmost first."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    spans = lambda f: F.transform(F.array(F.arrays_zip(f.alias("found"), F.slice(gaps, 1, F.size(f)).alias("gap"))), lambda pairs: F.zip_with(
        pairs,
        running(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["found"])), lambda a, b: a + b),
        lambda p, before: F.struct((before + F.length(p["gap"])).alias("start"), (before + F.length(p["gap"]) + F.length(p["found"])).alias("end"), p["found"].alias("found")),
    ))[0]
    return F.transform(F.array(found), spans)[0]


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 1, digit * 2).otherwise(digit)
        return total + twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def passes(kind: str, found: Column) -> Column:
    """The check of a strict match."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def plausible(kind: str, found: Column) -> Column:
    """The label of a wider match."""
    if kind == "email":
        plain = F.regexp_replace(F.regexp_replace(F.regexp_replace(found, r"\(at\)|\[at\]", "@"), r"\(dot\)|\[dot\]", "."), " ", "")
        return ~found.rlike(UNEVEN) & plain.rlike(f"^(?:{STRICT['email']})$") & plain.rlike(r"\.[A-Za-z]{2,}$")
    if kind == "ip":  # eight pairs of digits are a hardware address or a fingerprint
        return ~found.rlike("^[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){7}$")
    if kind == "phone":
        return passes(kind, found) & found.rlike(AREA)
    return passes(kind, found)


def described(text: Column, kind: str, spans: Column, wide: bool) -> Column:
    """Spans with their kind, whether they are right, and their features."""
    def describe(s: Column) -> Column:
        begin = F.greatest(s["start"] - CONTEXT, F.lit(0))
        before = F.lower(F.substr(text, begin + 1, s["start"] - begin))
        after = F.substr(text, s["end"] + 1, F.lit(1))
        flag = lambda c: F.coalesce(c, F.lit(False)).cast("int")
        return F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            (plausible if wide else passes)(kind, s["found"]).alias("right"),
            F.lit(KINDS.index(kind)).alias("kind"),
            F.lit(KINDS.index(kind) + len(KINDS) * wide).alias("pattern"),
            F.least(F.length(F.regexp_replace(s["found"], "[^0-9]", "")), F.lit(20)).alias("digits"),
            F.least(F.length(F.regexp_replace(s["found"], "[^ ().:/_-]", "")), F.lit(6)).alias("separators"),
            flag(before.rlike(CUES[kind])).alias("cue"),
            flag(before.rlike(COUNTER_CUES)).alias("counter_cue"),
            (flag(before.rlike(r"[\p{L}0-9_]$")) + flag(after.rlike(r"^[\p{L}0-9_]"))).alias("glued"),
        )

    return F.transform(spans, describe)


def masked(text: Column, spans: Column) -> Column:
    """The text with the sorted, disjoint spans blotted out, of the same length."""
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    stops = F.concat(F.transform(spans, lambda s: s["end"]), F.array(F.length(text)))
    parts = F.arrays_zip(ends.alias("a"), starts.alias("b"), stops.alias("c"))
    return F.array_join(F.transform(parts, lambda p: F.concat(F.substr(text, p["a"] + 1, p["b"] - p["a"]), F.repeat(F.lit("\u0001"), p["c"] - p["b"]))), "")


def with_spans(docs: DataFrame, text: str) -> DataFrame:
    """``(row, body, strict, wide)``: all strict matches of each text, and the wider
    patterns' matches in what the right ones leave."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    none = F.array().cast("array<struct<start:int,end:int,right:boolean,kind:int,pattern:int,digits:int,separators:int,cue:int,counter_cue:int,glued:int>>")
    filled = F.col("body").rlike("[0-9@]|\\(at\\)|\\[at\\]")
    strict = F.concat(*(described(F.col("body"), k, matches(F.col("body"), STRICT[k]), False) for k in KINDS))

    def without(text: Column, kind: int) -> Column:
        """The text without the right spans of one kind, which are disjoint."""
        return F.transform(F.array(text), lambda t: masked(t, F.filter("strict", lambda s: s["right"] & (s["kind"] == kind))))[0]

    rows = rows.withColumn("strict", F.when(filled, strict).otherwise(none))
    rest = F.col("body")
    for kind in range(len(KINDS)):
        rest = without(rest, kind)
    rows = rows.withColumn("rest", F.when(F.exists("strict", lambda s: s["right"]), rest).otherwise(F.col("body")))
    wide = F.concat(*(described(F.col("rest"), k, matches(F.col("rest"), WIDE[k]), True) for k in KINDS))
    return rows.withColumn("wide", F.when(filled, wide).otherwise(none)).drop("rest")


@dataclass
class Trees:
    """Boosted regression trees: nested ``(feature, level, low, high)`` with leaf
    values, and the score each pattern's matches have to reach."""

    base: float
    trees: list
    cuts: dict[int, float]

    def score(self, span: Column) -> Column:
        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, level, low, high = node
            return F.when(span[FEATURES[feature]] <= level, value(low)).otherwise(value(high))

        return sum((value(t) for t in self.trees), F.lit(self.base))

    def accepts(self, span: Column) -> Column:
        score = F.transform(F.array(self.score(span)), lambda s: F.coalesce(*(F.when(span["pattern"] == k, s >= cut) for k, cut in self.cuts.items()), F.lit(False)))
        return score[0] if self.cuts else F.lit(False)


def _grow(x: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, depth: int):
    """A tree on weighted rows: the split with the greatest gain, then both sides."""
    leaf = RATE * float(gradient.sum() / (curvature.sum() + 1))
    if not depth:
        return leaf
    fit = lambda g, h: g * g / (h + 1)
    best = (1e-6, None)
    for feature in range(x.shape[1]):
        for level in np.unique(x[:, feature])[:-1]:
            low = x[:, feature] <= level
            gain = fit(gradient[low].sum(), curvature[low].sum()) + fit(gradient[~low].sum(), curvature[~low].sum()) - fit(gradient.sum(), curvature.sum())
            best = max(best, (float(gain), (feature, int(level))), key=lambda b: b[0])
    if best[1] is None:
        return leaf
    feature, level = best[1]
    low = x[:, feature] <= level
    return feature, level, _grow(x[low], gradient[low], curvature[low], depth - 1), _grow(x[~low], gradient[~low], curvature[~low], depth - 1)


def _value(node, x: np.ndarray) -> np.ndarray:
    if isinstance(node, float):
        return np.full(len(x), node)
    feature, level, low, high = node
    return np.where(x[:, feature] <= level, _value(low, x), _value(high, x))


def boost(x: np.ndarray, right: np.ndarray, wrong: np.ndarray, right_apart: np.ndarray, wrong_apart: np.ndarray) -> Trees:
    """Fit the log odds of ``right`` against ``wrong`` counts by feature values, and
    set the cuts on the counts kept apart."""
    total = right + wrong
    base = float(np.log((right.sum() + 1) / (wrong.sum() + 1)))
    scores, trees = np.full(len(x), base), []
    for _ in range(ROUNDS if total.sum() else 0):
        chance = 1 / (1 + np.exp(-scores))
        trees.append(_grow(x, right - total * chance, total * chance * (1 - chance), DEPTH))
        scores = scores + _value(trees[-1], x)
    cuts = {}
    for pattern in range(2 * len(KINDS)):
        own = np.flatnonzero(x[:, 0] == pattern)
        if pattern >= len(KINDS) and not (wrong + wrong_apart)[own].sum():  # what its kind as a whole has to reach
            own = np.flatnonzero(x[:, 0] % len(KINDS) == pattern % len(KINDS))
        if not (wrong + wrong_apart)[own].sum():
            continue
        own = own[np.argsort(-scores[own], kind="stable")]
        good, bad = np.cumsum(right_apart[own]), np.cumsum(wrong_apart[own])
        last = np.append(scores[own][1:] < scores[own][:-1], True)[: len(own)]  # equal scores stand or fall together
        fine = np.flatnonzero(last & (good > 0) & (good >= MIN_PRECISION * (good + bad)))
        if len(fine):
            cuts[pattern] = float(scores[own][fine[-1]]) - 1e-9
    return Trees(base, trees, cuts)


def fit_trees(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Trees:
    """Learn from all strict and wider matches.  The driver gets one row for each combination
    of feature values, of which there are at most a few thousand."""
    spans = with_spans(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text")
    spans = spans.select(held_out(F.col("row.doc_id")).alias("apart"), F.explode(F.concat("strict", "wide")).alias("s"))
    count = lambda right, apart: F.sum(((F.col("s.right") == right) & (F.col("apart") == apart)).cast("double"))
    counts = spans.groupBy(*(F.col(f"s.{f}").alias(f) for f in FEATURES)).agg(count(True, False), count(False, False), count(True, True), count(False, True))
    table = np.array([tuple(r) for r in counts.orderBy(*FEATURES).collect()], dtype=float).reshape(-1, len(FEATURES) + 4)
    return boost(table[:, : len(FEATURES)], *table[:, len(FEATURES) :].T)


def find_personal_data(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """``docs`` with ``base`` and ``spans``, arrays of ``(start, end, kind)`` in text
    order: the strict matches that pass their check, and these with the accepted
    wider ones.  Columns of the same name are replaced."""
    short = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    found = with_spans(docs, text)
    right = F.filter("strict", lambda s: s["right"])
    more = F.filter(F.concat(F.filter("strict", lambda s: ~s["right"]), F.col("wide")), trees.accepts)
    return unpack(found.select("row", short(right).alias("base"), F.array_distinct(short(F.concat(right, more))).alias("spans")), docs.columns, "base", "spans")


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    name = lambda k: F.element_at(F.array(*map(F.lit, KINDS)), k + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; what overlaps an
    earlier span goes with it."""
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("whole"), F.col(text).alias("body")), trees, "body")
    body = F.col("body")
    # The text before a span is kept from the furthest end of all earlier spans.
    furthest = lambda spans: running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    pairs = F.transform(F.array(F.col("spans")), lambda spans: F.zip_with(spans, furthest(spans), lambda s, end: F.struct(s.alias("s"), end.alias("end"))))[0]
    name = lambda k: F.element_at(F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS)), k + 1)
    parts = F.transform(pairs, lambda p: F.when(p["s"]["start"] < p["end"], F.lit("")).otherwise(F.concat(F.substr(body, p["end"] + 1, p["s"]["start"] - p["end"]), name(p["s"]["kind"]))))
    last = F.array_max(F.transform("spans", lambda s: s["end"]))
    clean = F.concat(F.array_join(parts, ""), F.substr(body, last + 1, F.length(body)))
    redacted = found.select("whole", F.when(F.size("spans") > 0, clean).otherwise(body).alias("clean"))
    return redacted.select(*(F.col("clean").alias(c) if c == text else F.col("whole")[c].alias(c) for c in docs.columns))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts of checked matches per document, and all spans that would be redacted."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_trees(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
