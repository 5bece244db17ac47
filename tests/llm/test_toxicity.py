"""The toxic words in these tests are made-up placeholders."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from string import punctuation

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from crossdock.llm import batches, queries, toxicity
from crossdock.llm.recurrent import ForwardPass, init_weights
from crossdock.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from crossdock.llm.toxicity_model import ModelOptions, fit
from crossdock.sources.literals import create_local_df

TOXIC_WORDS = ["zqwyxer", "zqwyxing", "zqwyxish", "zqwyxo"]


@pytest.fixture
def labels(spark):
    return lambda rows: create_local_df(
        spark, rows, "doc_id bigint, toxic int, text string"
    )


@pytest.fixture
def model(prose):
    toxic = [f"{prose(n)} {TOXIC_WORDS[n % 4]}! {prose(30)}" for n in range(40)]
    clean = [prose(n + 30) for n in range(120)]
    texts = [text.encode() for text in toxic + clean]
    return fit(texts, [True] * 40 + [False] * 120, ModelOptions(steps=15))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: value.shape for name, value in init_weights(3, 2, rng).items()}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(4, 3))
    d_logits = np.array([1.0, -2.0])
    windows = np.array([[0, 3], [1, 0], [1, -1], [2, -1]])
    d_weights, d_inputs = ForwardPass(
        weights, inputs, windows, training=True
    ).gradients(d_logits)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], d_weights[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in 1e-6, -2e-6, 1e-6:
                values[index] += delta
                losses.append(ForwardPass(weights, inputs, windows).logits @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def reference_score(model, text: str) -> float:
    """Return the maximum window toxicity probability, looping over windows, directions and words."""
    weights, options = model.weights, model.options

    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    def sum_embeddings(table: str, hashes: list) -> np.ndarray:
        rows = (
            weights[table][model.vocabularies[table] == value].sum(axis=0)
            for value in hashes
        )
        return sum(rows, np.zeros(options.embedding_size))

    def embed_word(word: str) -> np.ndarray:
        codes = np.array([*map(ord, f" {word} ")])
        ngrams = [codes[i : i + n] for n in (4, 5) for i in range(len(codes) - n + 1)]
        ngram_vector = sum_embeddings(
            "grams", [batches.hash_ngrams(g, len(g))[0] for g in ngrams]
        )
        return np.append(
            sum_embeddings("words", [xxh64_intdigest(word.encode())]), ngram_vector
        )

    def run_gru(window: list, direction: int):
        state = np.zeros(options.hidden_size)
        for vector in window:
            x_proj = (
                vector @ weights["input"][direction]
                + weights["gate_bias"][direction, :, 0]
            )
            h_proj = state @ weights["state"][direction]
            update, reset = sigmoid(x_proj[:2] + h_proj[:2])
            yield (
                state := (1 - update) * state
                + update * np.tanh(x_proj[2] + reset * h_proj[2])
            )

    inputs = [
        *map(
            embed_word, re.findall(f"[^ \t-\r{re.escape(punctuation)}]+", text.lower())
        )
    ]
    scores = [0.0]
    for start in range(0, len(inputs), options.window_stride):
        window = inputs[start : start + options.window_words]
        hidden_states = np.hstack(
            [[*run_gru(window, 0)], [*run_gru(window[::-1], 1)][::-1]]
        )
        attention = np.exp(hidden_states @ weights["attention"].ravel())
        pooled = attention @ hidden_states / attention.sum()
        scores.append(
            sigmoid(pooled @ weights["output"].ravel() + weights["output_bias"][0])
        )
        if start + options.window_words >= len(inputs):
            break
    return max(scores)


@pytest.mark.parametrize("slice_bytes", [50, batches.SLICE_BYTES])
def test_scores_match_reference_implementation(model, prose, monkeypatch, slice_bytes):
    monkeypatch.setattr(batches, "SLICE_BYTES", slice_bytes)
    texts = [
        "",
        " " * 90,
        *(prose(n_words) for n_words in (1, 31, 32, 33, 56, 57, 150)),
    ]
    texts += [
        f"{prose(pos)}, Zqwyxer's {prose(70 - pos)}" for pos in (0, 23, 31, 32, 70)
    ]
    expected = [reference_score(model, text) for text in texts]
    assert model.scores([text.encode() for text in texts]) == pytest.approx(
        expected, abs=1e-5
    )


def test_skips_near_duplicates_only_when_enabled(documents, labels, prose, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, *_: len(texts))
    text = prose(200)
    labels_df = labels([(doc_id, 1) for doc_id in range(5)])
    df = documents([(doc_id, f"{text} {doc_id}") for doc_id in range(5)])
    assert [
        train_toxicity(df, labels_df, skip_near_copies=skip) for skip in (True, False)
    ] == [1, 5]


def test_detects_toxic_words_at_any_position_and_in_unseen_forms(model, prose):
    words = prose(20_000).split()
    texts = [
        [*words[:pos], "zqwyxer", *words[pos:]]
        for pos in (0, 23, 24, 31, 32, 9999, 20_000)
    ]
    texts += [["You", "ZQWYXFUL,", "one"], words]
    *toxic_scores, clean_score = model.scores(
        [" ".join(text).encode() for text in texts]
    )
    assert min(toxic_scores) > 0.5 > clean_score


def test_model_learns_word_order(prose):
    def make_texts(phrase):
        return [f"{prose(3)} {phrase} {prose(3)}".encode() for _ in range(150)]

    options = ModelOptions(vocabulary=100_000, embedding_rate=0.02)
    model = fit(
        make_texts("zqw yxk") + make_texts("yxk zqw"),
        [True] * 150 + [False] * 150,
        options,
    )
    assert np.mean(model.scores(make_texts("zqw yxk")) > 0.5) > 0.85
    assert np.mean(model.scores(make_texts("yxk zqw")) > 0.5) < 0.15


def test_scores_and_filters_edge_case_rows(documents, odd_rows, model):
    toxic_rows = [
        (30, "zqwyxer zqwyxo"),
        (30, "zqwyxer zqwyxo"),
        (None, "a zqwyxing b"),
    ]
    df = documents(odd_rows + toxic_rows)
    scores = score_toxicity(df, model).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in odd_rows + toxic_rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    assert Counter(drop_toxic(df, model).collect()) == Counter(
        documents(odd_rows).collect()
    )
    assert score_toxicity(documents([]), model).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [(1, 1), (2, 1), (None, 1), (4, None), (6, 0), (6, 0)]]
)
def test_flags_nothing_when_trained_without_toxic_examples(
    documents, labels, odd_rows, rows
):
    model = train_toxicity(documents(odd_rows), labels(rows), ModelOptions(steps=3))
    assert model.scores([(text or "").encode() for _, text in odd_rows]).max() < 0.5


def test_training_sample_is_capped_without_truncating_texts(
    documents, labels, prose, monkeypatch
):
    def fake_fit(texts, toxic, options):
        return Counter(zip((len(text.decode()) for text in texts), toxic))

    monkeypatch.setattr(toxicity, "fit", fake_fit)
    df = documents([(doc_id, prose(10 if doc_id % 2 else 30)) for doc_id in range(40)])
    labels_df = labels([(doc_id, doc_id % 2) for doc_id in range(40)])
    sample = train_toxicity(df, labels_df, texts_per_label=6, bytes_per_label=500)
    assert sample == {(69, True): 6, (209, False): 2}


def test_held_out_accuracy_on_sample_data(spark, data_root):
    source = str(data_root / "sf0.1")
    rows = queries.toxicity_scores(spark, source).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    train_ids = {
        row.doc_id for row in queries.load_training_labels(spark, source).collect()
    }
    assert not any(row.held_out and row.doc_id in train_ids for row in rows)

    truth = {
        r["doc_id"]: r["toxic"]
        for r in pq.read_table(f"{source}/labels.parquet").to_pylist()
    }
    confusion = Counter(
        (truth.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] < 0.01 * confusion[0, 0]
