"""Language identification as a mixture of languages per document.

Each language is a distribution over hashed character 3-grams, counted over all labelled
documents.  A document's 3-grams are taken to come from several languages; expectation
maximisation finds the proportions under which they are likeliest.  The set of languages
is then chosen by penalised likelihood: one more language has to explain the text better
by more than its cost.

Everything but letters counts as a space.  Null texts and texts without a letter are
``und``, as is everything if no document is labelled.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import held_out, read_table

BUCKET_BITS = 16
SMOOTHING = 0.05
PENALTY = 3.0  # per language, times the log of the text's length
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Hash buckets of the 3-grams of a text's letters; none without letters."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, dtype=np.uint16)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one space after each word
    keep[0] = True
    codes = np.where(letter, codes, 32).astype(np.uint32)[keep]
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    return ((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - BUCKET_BITS)).astype(np.uint16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        grams: dict[str, list[np.ndarray]] = {}
        for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
            grams.setdefault(lang, []).append(trigrams(text.as_py()))
        for lang, found in grams.items():
            counts = np.bincount(np.concatenate(found), minlength=1 << BUCKET_BITS)
            totals[lang] = totals[lang] + counts if lang in totals else counts
    for lang, counts in totals.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(counts[at])], ["lang", "bucket", "n"])


@dataclass
class LanguageModel:
    languages: list[str]
    likelihoods: np.ndarray  # languages x buckets

    def _mix(self, given: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
        """Proportions by expectation maximisation, and their log likelihood."""
        share, total = np.full(len(given), 1 / len(given)), counts.sum()
        for _ in range(40):
            mixed = share @ given
            new = share * (given @ (counts / mixed)) / total
            settled = np.abs(new - share).max() < 1e-3
            share = new
            if settled:
                break
        return share, float(counts @ np.log(share @ given))

    def predict(self, text: str | None) -> tuple[str, float, dict[str, float]]:
        """The main language, a confidence from 0 to 1, and the chosen languages'
        proportions."""
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0, {}
        buckets, counts = np.unique(grams, return_counts=True)
        given = self.likelihoods[:, buckets]
        share, _ = self._mix(given, counts)
        order = np.argsort(-share, kind="stable")
        score = float((share[order[0]] * len(grams) + 1) / (len(grams) + len(share)))
        best, cost = None, PENALTY * np.log(len(grams) + 1)
        for size in range(1, max(1, int((share > 0.02).sum())) + 1):
            chosen = order[:size]
            part, fit = self._mix(given[chosen], counts) if size > 1 else (np.ones(1), float(counts @ np.log(given[chosen[0]])))
            if best is not None and fit - cost * size <= best[0]:
                break
            best = fit - cost * size, chosen, part
        _, chosen, part = best
        mixture = {self.languages[i]: float(p) for i, p in zip(chosen, part)}
        return max(mixture, key=mixture.get), min(score, 1.0), mixture


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the 3-grams of every labelled document.  The driver gets one row per
    language and bucket, so at most 65,536 for each language."""
    rows = labelled.where(F.col(lang).isNotNull()).select(text, lang)
    counted = rows.mapInArrow(_count, "lang STRING, bucket INT, n LONG").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names, bucket, n = (counted[c].to_numpy() for c in ("lang", "bucket", "n"))
    languages, row = np.unique(names.astype(str), return_inverse=True) if len(names) else ([], np.zeros(0, dtype=int))
    counts = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    np.add.at(counts, (row, bucket), n)
    return LanguageModel([str(x) for x in languages], (counts / counts.sum(axis=1, keepdims=True)).astype(np.float64))


def _predict(model: LanguageModel):
    kind = pa.map_(pa.string(), pa.float64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(batch.num_columns - 1)]
            langs, scores, shares = zip(*found) if found else ((), (), ())
            added = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array([list(s.items()) for s in shares], kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], [*batch.schema.names[:-1], "lang_pred", "score", "languages"])

    return run


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``languages`` (their proportions);
    columns of the same name are replaced."""
    own = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "languages")]
    rows = docs.select(*own, F.col(text).alias("_body"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_predict(model), f"{fields}, lang_pred STRING, score DOUBLE, languages MAP<STRING, DOUBLE>")


def keep_identified(docs: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The documents in a known language: not ``und``, and not a mixture in which
    even the main language has less than ``min_share``."""
    model = fit_languages(docs.select("text", "lang").where(~held_out(F.col("doc_id")) if "doc_id" in docs.columns else F.lit(True)))
    main = F.array_max(F.map_values("languages"))
    # Under other names, no column of the documents is replaced by a result.
    plain = [f"c{i}" for i in range(len(docs.columns))]
    found = identify_languages(docs.toDF(*plain), model, plain[docs.columns.index("text")])
    return found.where((F.col("lang_pred") != UNKNOWN) & (main >= min_share)).select(*plain).toDF(*docs.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
