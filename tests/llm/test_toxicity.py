"""Training and scoring see the same features, and long texts are learnt from.  All texts and insults are made up."""

import numpy as np

from crawlrank.llm import toxicity


def test_scoring_counts_features_as_training_does():
    texts = [b"the vilest, vilely said. All is well", b"vile vilest vilely", b"a quiet day. nothing else", b"another quiet day"] * 20
    chosen, weights, bias = toxicity.fit(texts, np.array([1, 1, 0, 0] * 20))
    model = toxicity.SentenceWeights({"feature": chosen, "weight": weights, "bias": bias})
    number = dict(zip(chosen.tolist(), weights))
    for text in texts[:4]:
        for sentence in toxicity.sentences(text):
            seen = {f for w in sentence.split() for f in toxicity.features(w)}
            assert np.isclose(model.score(sentence), bias + sum(number.get(f, 0) for f in seen))


def test_long_texts_teach(spark):
    filler = "some quiet words follow here and there. " * 2000
    rows = [(f"{i} {filler}" + ("what a grotty thing. " if i % 2 else "") + filler, i % 2) for i in range(40)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    found = toxicity.score(spark.createDataFrame([(1, "a grotty day"), (2, "a quiet day")], "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.score >= toxicity.THRESHOLD for r in found} == {1: True, 2: False}
