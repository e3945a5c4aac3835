import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts made up for the test: harsh words mark the toxic ones, symbols after each word the poor ones."""
    pick = random.Random(4)
    words = ["river", "stone", "light", "window", "garden", "paper", "morning", "letter", "quiet", "market"]
    rows = []
    for i in range(600):
        text = [pick.choice(words) for _ in range(60)]
        toxic, poor = i % 5 == 0, i % 4 == 0
        if toxic:
            text[7] = pick.choice(["grumpful", "grumpish", "grumper"])
        rows.append((i, " ".join(w + "$$$" * poor for w in text) + ".", int(toxic), int(not poor)))
    rows += [(1000, None, None, None), (1001, "", 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


@pytest.mark.parametrize("model,label", [(toxicity.toxicity_model, "toxic"), (quality.quality_model, "quality")])
def test_held_out_accuracy(labelled, model, label):
    score = model(labelled.select("doc_id", "text"), labelled.where("doc_id % 3 > 0").select("doc_id", label))
    got = labelled.where("doc_id % 3 = 0 OR text IS NULL").select(label, score("text").alias("score")).toPandas()
    assert got["score"].between(0, 1).all()
    known = got.dropna()
    assert np.mean((known["score"] > 0.5) == (known[label] == 1)) > 0.97


@pytest.mark.parametrize("model,label", [(toxicity.toxicity_model, "toxic"), (quality.quality_model, "quality")])
def test_without_labels_or_documents(labelled, model, label):
    docs, none = labelled.select("doc_id", "text"), labelled.select("doc_id", label).limit(0)
    score = model(docs, none)
    assert docs.select(score("text").alias("s")).where("s BETWEEN 0 AND 1").count() == docs.count()
    assert docs.limit(0).select(model(docs.limit(0), none)("text")).count() == 0


@pytest.mark.parametrize("module,model,text", [(toxicity, toxicity.toxicity_model, "plain words {}"), (quality, quality.quality_model, "plain words")])
def test_scores_keep_the_class_ratio_of_all_labels(spark, monkeypatch, module, model, text):
    # Texts made up for the test; they say nothing about their label, which is 1 for a tenth of them.
    monkeypatch.setattr(module, "TRAIN_DOCS", 100)
    docs = spark.createDataFrame([(i, text.format(i), int(i % 10 == 0)) for i in range(1000)], "doc_id long, text string, label int")
    score = model(docs, docs, "label")
    assert docs.select(F.avg(score("text"))).first()[0] == pytest.approx(0.1, abs=0.05)


def test_grammar_weighs_clauses():
    scorer = toxicity.ClauseScorer({"grump": 1.0})
    weight = lambda text: scorer.text(text)[0]
    assert weight("a fine day") == 0 and weight("what a grump") == 1
    assert weight("you grump") > weight("grump") > weight("he is not a grump") > 0
    assert weight("she said grump") < weight("grump")
    assert weight("I will destroy you") == 1 and weight("destroy the wall") == 0
    assert weight("what a _grump_") == weight("2grumps") == weight("I will _destroy_ you") == 1
    assert weight("never. grump") == 1  # a negation ends with its clause


def test_attention_gradients():
    model, random = quality.AttentionModel(5, hidden=4, gate=3), np.random.default_rng(1)
    x, starts, labels = random.normal(size=(7, 5)).astype(np.float32), np.array([0, 3, 4]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(x, starts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(x, starts, labels).items():
        model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
        flat, step = model.weights[name].reshape(-1), 1e-5
        for i in range(0, len(flat), 3):
            flat[i] += step
            up = loss()
            flat[i] -= 2 * step
            down = loss()
            flat[i] += step
            assert np.reshape(gradient, -1)[i] == pytest.approx((up - down) / (2 * step), abs=1e-4)


def test_no_passage_of_a_long_document_is_left_out_of_training():
    bag = np.arange(12.0).reshape(6, 2)
    assert (quality.condensed(bag, 6) == bag).all()
    assert quality.condensed(bag, 4).tolist() == [[0, 1], [3, 4], [6, 7], [9, 10]]


def test_evidence_is_the_same_in_and_outside_spark(spark):
    rows = [(3.0, 0.0), (40.0, 7.5), (5.0, 90.0), (0.0, 0.0)]
    got = spark.createDataFrame(rows, "toxic double, clean double").select(toxicity.evidence_sql(0.1)).collect()
    toxic, clean = np.array(rows).T
    assert [r[0] for r in got] == pytest.approx(toxicity.evidence(toxic, clean, 0.1).tolist())
