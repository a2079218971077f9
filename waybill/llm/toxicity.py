"""Toxicity scores from a small convolutional network over words.

Words are hashed to embeddings, filters one to three words wide run over the whole text,
and the greatest response of each filter decides, so one phrase is found in a text of any
length.  The network is trained in numpy on a bounded sample of labelled documents; every
document is scored in the tasks.

What counts as toxic differs by language, and so does the cut between the classes.  It is
set for each language on all labelled documents that the network did not learn from, and
scores are shifted so that the cut is at 0.3 everywhere.  The sample to learn from may hold
more toxic documents than the corpus; the cuts follow the classes' real sizes.  The language
is identified from the text.

Null texts and texts without words get the score of a text in which no filter responds.
Without labels of both classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.corpus import held_out, read_table, stored
from waybill.llm.hashing import word_bounds, word_hashes
from waybill.llm.language_mix import LanguageModel, fit_languages

CUT = 0.3
MAX_EXAMPLES = 6000  # labelled documents of each class to learn from
BUCKETS = 1 << 17
STEPS = 100  # bins for each unit of the log odds, to set the cuts on
SIZE, FILTERS, WIDTHS = 8, 12, (1, 2, 3)
_BREAKS = np.ones(256, dtype=bool)
_BREAKS[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = False


def word_buckets(text: str | None) -> np.ndarray:
    """Buckets of a text's words, in small letters; 0 is kept for the padding."""
    found = word_hashes(*word_bounds((text or "").lower().encode("utf-8", "surrogatepass"), _BREAKS))
    return (found % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.int32)


@dataclass
class Network:
    embeddings: np.ndarray
    filters: list[np.ndarray]  # per width: width * size x filters
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    cuts: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        table = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
        table[0] = 0
        filters = [rng.normal(0, 1 / np.sqrt(w * SIZE), (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        return cls(table, filters, np.zeros(FILTERS * len(WIDTHS), np.float32), rng.normal(0, 0.1, FILTERS * len(WIDTHS)).astype(np.float32))

    def respond(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's greatest response, and the word where it starts."""
        padded = np.concatenate((words, np.zeros(max(WIDTHS), np.int32)))
        given = self.embeddings[padded]
        count, most, places = len(padded) - max(WIDTHS) + 1, [], []
        for width, weights in zip(WIDTHS, self.filters):
            response = sum(given[j : j + count] @ weights[j * SIZE : (j + 1) * SIZE] for j in range(width))
            at = response.argmax(axis=0)
            most.append(response[at, np.arange(FILTERS)])
            places.append(at)
        return np.maximum(np.concatenate(most) + self.bias, 0), np.concatenate(places)

    def logit(self, words: np.ndarray) -> float:
        return float(self.respond(words)[0] @ self.weights + self.offset)


def train(examples: list[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 1) -> Network:
    """Adam on the log loss.  Only the words where a filter responds most get a
    gradient, so a step touches a few rows of the embeddings."""
    rng = np.random.default_rng(seed)
    net = Network.fresh(rng)
    dense = [*net.filters, net.bias, net.weights]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in dense]
    squares = np.full(BUCKETS, 1e-8, np.float32)
    step = 0
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(examples)), max(1, len(examples) // batch)):
            grads = [np.zeros_like(p) for p in dense]
            rows, changes, step = [], [], step + 1
            for i in chosen:
                padded = np.concatenate((examples[i], np.zeros(max(WIDTHS), np.int32)))
                pooled, places = net.respond(examples[i])
                error = 1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.offset, -30, 30))) - labels[i]
                grads[-1] += error * pooled
                net.offset -= rate * 0.1 * float(error) / len(chosen)
                back = error * net.weights * (pooled > 0)
                grads[-2] += back
                for k, width in enumerate(WIDTHS):
                    own = slice(k * FILTERS, (k + 1) * FILTERS)
                    inside = padded[places[own][:, None] + np.arange(width)]
                    grads[k] += (net.embeddings[inside].reshape(FILTERS, -1) * back[own, None]).T
                    rows.append(inside.ravel())
                    changes.append((net.filters[k] * back[own]).T.reshape(-1, SIZE))
            for p, g, (mean, square) in zip(dense, grads, moments):
                g /= len(chosen)
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
            at, where = np.unique(np.concatenate(rows), return_inverse=True)
            total = np.zeros((len(at), SIZE), np.float32)
            np.add.at(total, where, np.concatenate(changes) / len(chosen))
            total[at == 0] = 0
            squares[at] += (total * total).mean(axis=1)
            net.embeddings[at] -= 5 * rate * total / np.sqrt(squares[at])[:, None]
    return net


def best_cut(logits: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the greatest F1, in the middle of the gap it lies in, from the
    numbers of documents by distinct log odds; even odds without both classes."""
    if not clean.sum() or not toxic.sum():
        return 0.0
    order = np.argsort(-logits, kind="stable")
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum((clean + toxic)[order]) + toxic.sum())
    k = int(np.argmax(f1))
    return float(logits[order[k]] + logits[order[min(k + 1, len(order) - 1)]]) / 2


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.array([word_buckets(t.as_py()) for t in batch.column(1)], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), words, batch.column(1), batch.column(2)], ["label", "words", "text", "lang"])


def _odds(net: Network, languages: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(batch.num_columns - 1)]
            spoken = pa.array([languages.predict(t)[0] for t in texts], pa.string())
            odds = pa.array([net.logit(word_buckets(t)) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], spoken, odds], [*batch.schema.names[:-1], "_spoken", "_odds"])

    return run


def log_odds(docs: DataFrame, net: Network, languages: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the language and the network's log odds of each text; all that is
    costly in a score, and small if the texts are left out."""
    rows = docs.select("*", F.col(text).alias("_body"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_odds(net, languages), f"{fields}, _spoken STRING, _odds DOUBLE")


def set_cuts(net: Network, odds: DataFrame, apart: DataFrame, learned: np.ndarray) -> None:
    """Set the cuts on the documents ``apart`` (``doc_id``, ``label``), whose log odds are
    in ``odds``.  They stand for the ``learned`` ones of their class too, so that both
    classes keep their real sizes.  The driver gets one row for each language and bin."""
    bins = F.bround(F.greatest(F.least("_odds", F.lit(30.0)), F.lit(-30.0)) * STEPS).cast("int")
    binned = odds.select("doc_id", F.col("_spoken").alias("spoken"), bins.alias("bin")).join(apart, "doc_id")
    count = lambda k: F.sum((F.col("label") == k).cast("double"))
    counts = binned.groupBy("spoken", "bin").agg(count(0).alias("clean"), count(1).alias("toxic")).orderBy("spoken", "bin").toArrow()
    logits = counts["bin"].to_numpy() / STEPS
    clean, toxic = counts["clean"].to_numpy(), counts["toxic"].to_numpy()
    weigh = lambda found, seen: found * (1 + seen / max(found.sum(), 1))
    sizes = weigh(clean, learned[0]), weigh(toxic, learned[1])
    net.cuts = {"": best_cut(logits, *sizes)}
    spoken = counts["spoken"].to_numpy()
    for language in np.unique(spoken.astype(str)):
        own = spoken == language
        if toxic[own].sum() >= 20:
            net.cuts[str(language)] = best_cut(logits[own], *(x[own] for x in sizes))


def with_scores(odds: DataFrame, net: Network) -> DataFrame:
    """``score`` (0 to 1, with every language's cut at 0.3) and ``predicted`` from the log odds."""
    cuts = F.create_map(*[F.lit(x) for language, cut in net.cuts.items() if language for x in (language, float(cut))]) if len(net.cuts) > 1 else None
    cut = F.lit(float(net.cuts[""])) if cuts is None else F.coalesce(cuts[F.col("_spoken")], F.lit(float(net.cuts[""])))
    shifted = F.greatest(F.least(F.col("_odds") - cut + float(np.log(CUT / (1 - CUT))), F.lit(30.0)), F.lit(-30.0))
    return odds.withColumn("score", 1 / (1 + F.exp(-shifted))).withColumn("predicted", (F.col("score") >= CUT).cast("int")).drop("_spoken", "_odds")


def _without_scores(docs: DataFrame) -> DataFrame:
    return docs.select(*[c for c in docs.columns if c.lower() not in ("score", "predicted", "_spoken", "_odds", "_body")])


def fit_and_score(docs: DataFrame, labels: DataFrame, rows: DataFrame, label: str = "toxic", max_examples: int = MAX_EXAMPLES) -> tuple[Network | None, LanguageModel | None, DataFrame]:
    """The network, the languages and ``rows`` with their scores.

    Learns from up to ``max_examples`` documents of each class, chosen by a hash of
    their ids from four fifths of the labelled ones; the driver holds this sample only.  All other labelled ones
    set the cuts.  ``rows`` has ``doc_id`` and ``text`` of all ``docs``: each text is gone through
    once, and the labels meet its log odds, not the text."""
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)").distinct()
    to_learn = chosen.where(F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(5)) != 0)
    classes = [to_learn.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for k in (0, 1)]
    sample = stored(classes[0].unionByName(classes[1]), "toxicity-labels")
    # At most ``max_examples`` ids of each class: broadcast, so that no text is shuffled.
    texts = stored(docs.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id").select("label", "text", "lang"), "toxicity-sample")
    found = texts.mapInArrow(_examples, "label INT, words ARRAY<INT>, text STRING, lang STRING").select("label", "words").toArrow()
    truth = found["label"].to_numpy()
    if len(np.unique(truth)) < 2:
        return None, None, _without_scores(rows).select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).drop("text")
    words = [w.values.to_numpy(zero_copy_only=False).astype(np.int32) for w in found["words"]]
    order = np.array(sorted(range(len(words)), key=lambda i: words[i].tobytes()))
    net = train([words[i] for i in order], truth[order].astype(np.float32))
    languages = fit_languages(texts)
    odds = stored(log_odds(_without_scores(rows), net, languages).drop("text"), "toxicity-odds")
    others = chosen.join(sample.select("doc_id"), "doc_id", "left_anti")
    set_cuts(net, odds, others, np.bincount(truth, minlength=2))
    return net, languages, with_scores(odds, net)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = MAX_EXAMPLES) -> tuple[Network | None, LanguageModel | None]:
    """Learn to score other documents, see :func:`fit_and_score`."""
    return fit_and_score(docs, labels, docs.select("doc_id", "text"), label, max_examples)[:2]


def score_toxicity(docs: DataFrame, net: Network | None, languages: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on); columns of
    the same name are replaced."""
    own = _without_scores(docs)
    if net is None:
        return own.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    return with_scores(log_odds(own, net, languages, text), net)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = read_table(spark, root, "documents")
    known = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return fit_and_score(docs, known, docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"))[2]
