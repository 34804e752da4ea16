"""The recurrent model: gradients, agreement of training and scoring, and gains on text with structure."""

import math
from collections import Counter

import numpy as np

from cartlens.llm import gru, language_model


def test_gradients_equal_finite_differences():
    model = gru.GruModel.new(64, 3, hidden=4)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    rng = np.random.default_rng(0)
    states, codes, gradients = rng.normal(size=(9, 4)), rng.integers(0, 67, 9), {}
    _, back = model.outputs(states, codes, gradients)
    for name, at in (("classes", (1, 2)), ("class_bias", (0, 1)), ("words", (codes.min(), 1)), ("word_bias", (codes.min(), 0))):
        model.p[name][at] += 1e-5
        up = model.outputs(states, codes)[0].sum()
        model.p[name][at] -= 2e-5
        down = model.outputs(states, codes)[0].sum()
        model.p[name][at] += 1e-5
        assert abs(gradients[name][at] + (up - down) / 2e-5) < 1e-4
    states[2, 1] += 1e-5
    up = model.outputs(states, codes)[0].sum()
    states[2, 1] -= 2e-5
    assert abs(back[2, 1] + (up - model.outputs(states, codes)[0].sum()) / 2e-5) < 1e-4


def test_probabilities_sum_to_one_and_texts_are_scored_whole():
    model = gru.GruModel.new(64, 3, hidden=4)
    total = sum(math.exp(gru.log_likelihoods(model, [np.array([5, c])])[0]) for c in range(67))
    assert abs(total - math.exp(gru.log_likelihoods(model, [np.array([5])])[0])) < 1e-5
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 67, n) for n in (3, 700, 1, 40)]
    together = gru.log_likelihoods(model, texts, held=50)
    assert np.allclose(together, [gru.log_likelihoods(model, [t])[0] for t in texts], rtol=1e-4)


def test_training_learns_an_order_of_words():
    texts = [np.array([(s + k) % 10 for k in range(50)]) for s in range(10)] * 20
    model = gru.fit_gru(gru.GruModel.new(64, 3), texts, updates=150, lanes=16)
    assert gru.log_likelihoods(model, texts[:1])[0] > -0.3 * 50 > 50 * math.log(1 / 10)


def test_documents_are_scored_by_counts_and_model(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 4)
    monkeypatch.setattr(language_model.build_vocabulary, "__defaults__", (language_model.MODEL_WORDS, 4))
    texts = ["A b a c", "a b\tb É", None, "", "q r s t u", "a " * 3000]
    training = spark.createDataFrame([(i, t) for i, t in enumerate(texts[:4])], "doc_id long, text string")
    documents = spark.createDataFrame([*((i, t, 1) for i, t in enumerate(texts)), (None, "b new", 1)], "doc_id long, text string, n int")
    counts = Counter(w for t in texts[:4] for w in language_model.tokens(t or ""))
    n, size = counts.total(), counts.total() + 0.5 * (len(counts) + 1)
    found = language_model.score_documents(documents, training).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        words = language_model.tokens("b new" if r["doc_id"] is None else texts[r["doc_id"]] or "")
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), n)
        assert abs(r["base_score"] - sum(math.log10((counts[w] + 0.5) / size) for w in words)) < 1e-6
        assert r["score"] < 0
    assert language_model.score_documents(documents, training.limit(0)).count() == len(texts) + 1
    assert language_model.score_documents(documents.limit(0), training).count() == 0


def test_model_beats_word_counts_on_held_out_documents(spark, small_dir):
    rows = language_model.document_likelihood(spark, small_dir).where("held_out").collect()
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_every_document_is_read_equally_often(spark):
    training = spark.range(3500).selectExpr("id AS doc_id", "concat('a b ', id) AS text").union(spark.sql("SELECT -1L, NULL"))
    vocabulary = language_model.build_vocabulary(language_model.count_words(training))
    rows = language_model.encoded_texts(training, vocabulary, 3).collect()
    assert len(rows) == 3 * 3501 and {r["round"] for r in rows} == set(range(language_model.ROUNDS))
    assert sum(len(r["codes"]) for r in rows) == 3 * (3500 * 4 + 1)


def test_sums_of_window_gradients_equal_finite_differences():
    model = gru.GruModel.new(64, 3, hidden=4)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    rng = np.random.default_rng(2)
    x, y, state = rng.integers(0, 68, (5, 3)), rng.integers(0, 67, (5, 3)), rng.normal(size=(3, 4))
    x[2, 1] = model.start_code
    x[4, 0] = x[0, 0]

    def loss():
        now, total = state, 0.0
        for codes, following in zip(x, y, strict=True):
            now = model.step(model.p["inputs"][codes], now * (codes != model.start_code)[:, None])[0]
            total -= model.outputs(now, following)[0].sum()
        return total

    _, gradients = gru._window_gradients(model, x, y, state)
    for name, at in [("inputs", (x[0, 0], i)) for i in (0, 5, 10)] + [("recurrent", (i, j)) for i in (0, 3) for j in (1, 6, 11)]:
        model.p[name][at] += 1e-5
        up = loss()
        model.p[name][at] -= 2e-5
        assert abs(gradients[name][at] - (up - loss()) / 2e-5) < 1e-4
        model.p[name][at] += 1e-5


def test_tasks_learn_and_average(spark, monkeypatch):
    # Two made-up orders of words.
    monkeypatch.setattr(language_model, "TASK_WORDS", 100_000)
    rows = [(i, "a b c d e f " * 200 if i % 2 else "z y x w v u " * 200) for i in range(1600)]
    training = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    for r in language_model.score_documents(training.where("doc_id IN (0, 1599)"), training).collect():
        assert r["score"] > 0.3 * r["base_score"]
