"""Language, quality and toxicity on held-out text, and odd rows for each."""

from __future__ import annotations

import numpy as np
import pytest

from cooccur.llm.language import LanguageModel, fit_languages, identify, train_language_model, with_language
from cooccur.llm.quality import train_quality, with_quality
from cooccur.llm.toxicity import train_toxicity, with_toxicity

# Syllables of invented languages; all texts in this file are made up for the tests.
SYLLABLES = {"xa": "ka to mi rel an dor".split(), "xb": "schu ver gen ich tz ö".split()}


def made_text(language, seed, words=60):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[language], 3)) for _ in range(words))


def scored(spark, add, model):
    rows = [(1, None, "own"), (2, "", "own"), (3, "12 34 !?", "own"), (3, "kato " * 60_000, "own")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    assert add(documents.limit(0), model).isEmpty()
    found = add(documents, model)
    assert found.columns[:3] == ["doc_id", "text", "score"]
    found = found.orderBy("doc_id", "text").collect()
    assert len(found) == 4 and all(0 <= row["score"] <= 1 for row in found)
    return found


def test_language_of_unseen_text(spark):
    model = train_language_model({k: [made_text(k, n) for n in range(20)] for k in SYLLABLES})
    for language in SYLLABLES:
        assert identify(model, made_text(language, 99)) == (language, pytest.approx(1))
    found = scored(spark, with_language, model)
    assert [row["lang_pred"] for row in found] == ["und", "und", "und", "xa"]


def test_code_lengths_are_those_of_a_probability(spark):
    """In every context, the probabilities of all byte classes sum to one."""
    model = train_language_model({k: [made_text(k, n) for n in range(5)] for k in SYLLABLES})
    total = np.exp2(-model.costs.astype(np.float64)).reshape(-1, model.n_classes, 2).sum(axis=1)
    assert total == pytest.approx(np.ones_like(total), abs=0.02)


def test_languages_without_training_rows(spark):
    rows = spark.createDataFrame([(1, "kato", None)], "doc_id long, text string, lang string")
    model = fit_languages(rows)
    assert isinstance(model, LanguageModel)
    assert with_language(rows, model).first()["lang_pred"] == "und"


def test_quality_of_unseen_text(spark):
    good = [made_text("xa", n) for n in range(200)]
    bad = [" ".join(f"{w}###" for w in made_text("xa", n).upper().split()) for n in range(200)]
    label = np.array([1, 0] * 100 + [0, 1] * 100)
    texts = [(good if v else bad)[k // 2] for k, v in enumerate(label)]
    model = train_quality(texts, label, np.ones(400))
    found = scored(spark, with_quality, model)
    assert found[0]["score"] == found[1]["score"]
    documents = spark.createDataFrame([(1, made_text("xa", 999)), (0, made_text("xa", 999).upper() + "###")], "doc_id long, text string")
    good_score, bad_score = (row["score"] for row in with_quality(documents, model).collect())
    assert good_score > 0.5 > bad_score


def test_toxicity_of_misspelt_words_in_long_text(spark):
    plain = [made_text("xa", n) for n in range(400)]
    rude = [f"{t[:90]} wretchhead {t[90:]}" if n % 2 else t for n, t in enumerate(plain)]
    model = train_toxicity(rude, np.arange(400) % 2, np.ones(400))
    found = scored(spark, with_toxicity, model)
    assert found[3]["score"] < 0.3
    long_text = made_text("xa", 777, 5000)
    documents = spark.createDataFrame([(1, long_text + " wretchhaed"), (0, long_text)], "doc_id long, text string")
    assert [row["score"] >= 0.3 for row in with_toxicity(documents, model).collect()] == [True, False]


def test_models_without_labels_are_undecided(spark):
    none = np.zeros(0, np.int64)
    for train, add in ((train_quality, with_quality), (train_toxicity, with_toxicity)):
        assert {row["score"] for row in scored(spark, add, train([], none, none.astype(float)))} == {0.5}
