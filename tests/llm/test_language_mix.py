"""Languages of made-up corpora, and of texts that mix them."""

from __future__ import annotations

import random

from waybill.llm.language_mix import fit_languages, identify_languages, keep_identified

SYLLABLES = {"xa": "ka ti mo ru ne".split(), "xb": "schu ber tze lich ung".split(), "xc": "éa où çai ré ê".split()}


def text(rng, lang, words=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


def test_languages_and_mixtures(documents):
    rng = random.Random(2)
    labelled = documents([(i, text(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 30)] + [(900, None, "xa"), (901, "ka", None)])
    model = fit_languages(labelled)
    assert model.languages == list(SYLLABLES)
    fresh = {100 + i: lang for i, lang in enumerate(list(SYLLABLES) * 5)}
    rows = [(i, text(rng, lang, 25)) for i, lang in fresh.items()] + [(1, f"{text(rng, 'xa')} {text(rng, 'xb', 20)}"), (2, None), (3, ""), (4, "12 !?"), (5, "K"), (6, text(rng, "xc", 20000))]
    got = {r.doc_id: r for r in identify_languages(documents(rows).withColumnRenamed("source", "score"), model).collect()}
    assert {i: got[i].lang_pred for i in fresh} == fresh
    assert got[1].lang_pred == "xa" and set(got[1].languages) == {"xa", "xb"} and 0.5 < got[1].languages["xa"] < 0.95
    assert [got[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3 and got[5].lang_pred != "und" and got[6].lang_pred == "xc"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_filter_and_no_labels(documents):
    rng = random.Random(3)
    rows = [(i, text(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 10)]
    assert sorted(r.doc_id for r in keep_identified(documents([*rows, (50, "..."), (51, None)])).collect()) == list(range(30))
    none = documents([(1, "some text")])
    assert identify_languages(none, fit_languages(none)).first().lang_pred == "und"
    assert identify_languages(none.where("false"), fit_languages(none)).count() == 0
