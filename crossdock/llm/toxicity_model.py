"""Toxicity classifier: word and character n-gram features, sliding windows, and training.

Each word's input concatenates its word embedding with the sum of its character n-gram embeddings,
so inflected and unseen forms are recognised. The network in :mod:`crossdock.llm.recurrent` scores
every window, and a text's score is the maximum over its windows. Labels are per text, so training
alternates between finding each text's highest-scoring window and fitting the network to those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from math import ceil
from string import punctuation

import numpy as np

from crossdock.llm.batches import (
    WordSequence,
    hash_ngrams,
    hash_values,
    lengths_to_offsets,
    iter_weighted_ranges,
    ranges,
    iter_window_slices,
)
from crossdock.llm.recurrent import (
    Adam,
    ForwardPass,
    Weights,
    init_weights,
    sigmoid,
    scatter_add_rows,
)

_NGRAM_LENGTHS = (4, 5)
_EMBEDDING_TABLES = ("words", "grams")
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_MIN_DOCUMENT_FREQUENCY = 3
_WINDOWS_AT_ONCE = 1024
_TRAINING_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class ModelOptions:
    """Model size and training hyperparameters.

    The top ``vocabulary`` words and character n-grams by association with the label each get an
    embedding. A tenth as many of the most frequent ones are added for context. Each of the
    ``passes`` reselects the highest-scoring windows and runs ``steps`` optimizer steps on them,
    capped at ``epochs`` epochs.
    """

    window_words: int = 32
    window_stride: int = 24
    vocabulary: int = 2000
    embedding_size: int = 8
    hidden_size: int = 8
    passes: int = 3
    steps: int = 50
    epochs: int = 8
    batch_windows: int = 128
    learning_rate: float = 0.02
    embedding_rate: float = 0.002
    seed: int = 0


class _TokenizedTexts:
    """Texts as sliding windows of word ids, with the features of each distinct word.

    ``features`` maps each embedding table to its feature hashes and the corresponding word ids.
    """

    def __init__(self, texts: list[bytes], options: ModelOptions) -> None:
        words = WordSequence([text.translate(_PUNCTUATION_TO_SPACE) for text in texts])
        self.tokens, unique_words = words.numbered()
        self.offsets = words.offsets
        self.n_words = len(unique_words)
        joined_words = " " + b"".join(unique_words).decode(errors="replace").lower()
        self.features = {
            "words": (
                hash_values(joined_words.encode().split(b" ")[1:-1]),
                np.arange(self.n_words),
            ),
            "grams": _char_ngrams(joined_words),
        }
        self._width = options.window_words
        stride = options.window_stride
        lengths = np.diff(self.offsets)
        window_counts = np.where(
            lengths > 0, 1 - np.minimum(self._width - lengths, 0) // stride, 0
        )
        self.window_texts = np.repeat(np.arange(len(texts)), window_counts)
        window_indices = ranges(np.zeros_like(window_counts), window_counts)
        self._window_starts = self.offsets[self.window_texts] + stride * window_indices

    def windows(self, indices: np.ndarray | slice) -> np.ndarray:
        positions = self._window_starts[indices] + np.arange(self._width)[:, None]
        in_bounds = positions < self.offsets[self.window_texts[indices] + 1]
        return np.where(in_bounds, self.tokens.take(positions, mode="clip"), -1)

    def features_by_text(self, table: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature hash) pairs as two parallel arrays."""
        hashes, feature_word_ids = self.features[table]
        unique_hashes, inverse = np.unique(
            hashes[np.argsort(feature_word_ids)], return_inverse=True
        )
        counts = np.bincount(feature_word_ids, minlength=self.n_words)
        text_ids = np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
        text_ids, word_ids = np.divmod(_distinct(text_ids << 32 | self.tokens), 1 << 32)
        feature_ids = inverse[
            ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])
        ]
        pairs = _distinct(np.repeat(text_ids, counts[word_ids]) << 32 | feature_ids)
        return pairs >> 32, unique_hashes[pairs & 0xFFFFFFFF]


def _distinct(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_counts=True)[0]


def _char_ngrams(joined_words: str) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and word ids for space-separated words, including boundary spaces."""
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32)
    char_word_ids = np.cumsum(code_points == ord(" ")) - 1
    hashes, word_ids = [], []
    for length in _NGRAM_LENGTHS:
        starts = np.flatnonzero(
            char_word_ids[: 1 - length] == char_word_ids[length - 2 : -1]
        )
        hashes.append(hash_ngrams(code_points, length)[starts])
        word_ids.append(char_word_ids[starts])
    return np.concatenate(hashes), np.concatenate(word_ids)


def _compact_vocabulary(
    windows: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids used in the windows, and the windows reindexed to that subset."""
    is_used = np.zeros(n_words + 1, bool)
    is_used[windows] = True
    return (
        np.flatnonzero(is_used[:-1]),
        np.append(np.cumsum(is_used[:-1]) - 1, -1)[windows],
    )


# Maps each table to its embedding row indices and the ids of the words they contribute to.
_FeatureLookups = dict[str, tuple[np.ndarray, np.ndarray]]


@dataclass
class ToxicityModel:
    """``vocabularies`` holds the sorted feature hashes for each embedding table in ``weights``."""

    options: ModelOptions
    vocabularies: dict[str, np.ndarray]
    weights: Weights

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return each UTF-8 text's maximum window toxicity probability, or 0 if it has no words."""
        max_logits = np.full(len(texts), -np.inf)
        options = self.options
        normalized = [text.translate(_PUNCTUATION_TO_SPACE) for text in texts]
        for text_ids, slices in iter_window_slices(
            normalized, options.window_words, options.window_stride
        ):
            tokenized = _TokenizedTexts(slices, options)
            logits = self.logits(tokenized, self.look_up(tokenized))
            np.maximum.at(max_logits, text_ids[tokenized.window_texts], logits)
        return sigmoid(max_logits)

    def look_up(self, tokenized: _TokenizedTexts) -> _FeatureLookups:
        lookups = {}
        for table, (hashes, word_ids) in tokenized.features.items():
            vocabulary = self.vocabularies[table]
            # Most features are out of vocabulary, so prefilter cheaply on the high hash bits.
            prefix_mask = np.zeros(1 << 18, bool)
            prefix_mask[vocabulary >> np.uint64(46)] = True
            matches = np.flatnonzero(
                prefix_mask.take((hashes >> np.uint64(46)).view(np.int64))
            )
            matches = matches[np.isin(hashes[matches], vocabulary)]
            lookups[table] = (
                np.searchsorted(vocabulary, hashes[matches]),
                word_ids[matches],
            )
        return lookups

    def inputs(self, lookups: _FeatureLookups, n_words: int) -> np.ndarray:
        embeddings = (
            (word_ids, self.weights[table][rows])
            for table, (rows, word_ids) in lookups.items()
        )
        return np.hstack(
            [
                scatter_add_rows(word_ids, vectors, n_words)
                for word_ids, vectors in embeddings
            ]
        )

    def logits(
        self, tokenized: _TokenizedTexts, lookups: _FeatureLookups
    ) -> np.ndarray:
        inputs = self.inputs(lookups, tokenized.n_words)
        logits = np.empty(len(tokenized.window_texts))
        for start in range(0, len(logits), _WINDOWS_AT_ONCE):
            batch = slice(start, start + _WINDOWS_AT_ONCE)
            used_ids, windows = _compact_vocabulary(
                tokenized.windows(batch), tokenized.n_words
            )
            logits[batch] = ForwardPass(self.weights, inputs[used_ids], windows).logits
        return logits


def fit(texts: list[bytes], labels: list[bool], options: ModelOptions) -> ToxicityModel:
    """Train on labelled UTF-8 texts. Deterministic for the same texts in the same order."""
    rng = np.random.default_rng(options.seed)
    sizes = np.array([len(text) for text in texts], np.int64)
    chunks = [
        (_TokenizedTexts(texts[start:end], options), np.array(labels[start:end], bool))
        for start, end in iter_weighted_ranges(sizes, _TRAINING_SLICE_BYTES)
    ] or [(_TokenizedTexts([], options), np.zeros(0, bool))]
    model = _initialize_model(chunks, options, rng)
    lookups = [model.look_up(tokenized) for tokenized, _ in chunks]
    optimizer = Adam(model.weights)
    for pass_index in range(options.passes):
        examples = _MostToxicWindows(model, chunks, lookups)
        learning_rates = dict.fromkeys(
            model.weights, options.learning_rate / (pass_index + 1)
        )
        learning_rates |= dict.fromkeys(
            _EMBEDDING_TABLES, options.embedding_rate / (pass_index + 1)
        )
        for batch in examples.batches(options, rng):
            optimizer.step(_compute_gradients(model, *batch), learning_rates)
    return model


def drop_near_duplicates(
    texts: list[bytes], labels: list[bool]
) -> tuple[list[bytes], list[bool]]:
    """Drop near-duplicates of earlier texts with the same label. Returns texts and labels.

    Many near-duplicates of one text would make all of its rare words look predictive.
    """
    seen: dict[bool, set[int]] = {False: set(), True: set()}
    keep_mask = []
    for text, label in zip(texts, labels):
        sketch = _distinct(hash_ngrams(np.frombuffer(text, np.uint8), 32))[:16].tolist()
        keep_mask.append(2 * len(seen[label].intersection(sketch)) <= len(sketch))
        seen[label].update(sketch)
    return list(compress(texts, keep_mask)), list(compress(labels, keep_mask))


def _initialize_model(
    chunks: list[tuple[_TokenizedTexts, np.ndarray]],
    options: ModelOptions,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Initialize from feature counts, as there are too few labels for gradient descent alone.

    The first component of each embedding is the feature's evidence score. One hidden unit per
    direction propagates it to the attention and output layers.
    """
    embedding_size = options.embedding_size
    weights = init_weights(2 * embedding_size, options.hidden_size, rng)
    vocabularies = {}
    for table in _EMBEDDING_TABLES:
        vocabularies[table], evidence = _select_features(
            chunks, table, options.vocabulary
        )
        weights[table] = rng.normal(0, 0.01, (len(evidence), embedding_size)).astype(
            np.float32
        )
        weights[table][:, 0] = evidence
    weights["input"][:, 2, [0, embedding_size], 0] = 2, 1
    weights["attention"][:, 0], weights["output"][:, 0], weights["output_bias"][:] = (
        6,
        6,
        -3,
    )
    return ToxicityModel(options, vocabularies, weights)


def _select_features(
    chunks: list[tuple[_TokenizedTexts, np.ndarray]], table: str, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select features to embed with a likelihood ratio test. Returns hashes and evidence scores.

    Evidence ranges from 0 to 1. It is 0 up to the level expected by chance among this many
    features, and 1 for a highly significant feature that occurs only in toxic texts.
    """
    hashes, doc_freq, toxic_freq = np.empty(0, np.uint64), np.empty(0), np.empty(0)
    for tokenized, labels in chunks:
        text_ids, chunk_hashes = tokenized.features_by_text(table)
        hashes, inverse = np.unique(
            np.append(hashes, chunk_hashes), return_inverse=True
        )
        doc_freq = np.bincount(inverse, np.append(doc_freq, np.ones(len(chunk_hashes))))
        toxic_freq = np.bincount(inverse, np.append(toxic_freq, labels[text_ids]))
    base_rate = (toxic_freq.sum() + 1) / (doc_freq.sum() + 2)
    class_counts = (toxic_freq, doc_freq * base_rate), (
        doc_freq - toxic_freq,
        doc_freq * (1 - base_rate),
    )
    llr = sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in class_counts
    )
    by_llr, by_frequency = (
        np.argsort(-values, kind="stable") for values in (llr, doc_freq)
    )
    selected = np.union1d(by_llr[:top_k], by_frequency[: top_k // 10])
    # Drop rare features, which the network would use to memorize individual texts.
    selected = selected[doc_freq[selected] >= _MIN_DOCUMENT_FREQUENCY]
    confidence = np.clip(2 * llr[selected] / np.log(len(hashes) + 2) - 1.2, 0, 1)
    purity = np.clip(
        (toxic_freq[selected] / doc_freq[selected] - base_rate) / (1 - base_rate), 0, 1
    )
    return hashes[selected], confidence * purity**4


class _MostToxicWindows:
    """Each labelled text's highest-scoring window under the current model, with its label."""

    def __init__(
        self,
        model: ToxicityModel,
        chunks: list[tuple[_TokenizedTexts, np.ndarray]],
        lookups: list[_FeatureLookups],
    ) -> None:
        word_offsets = lengths_to_offsets(
            [tokenized.n_words for tokenized, _ in chunks]
        )
        windows, labels = [], []
        for (tokenized, chunk_labels), lookup, offset in zip(
            chunks, lookups, word_offsets
        ):
            order = np.argsort(-model.logits(tokenized, lookup), kind="stable")
            text_ids, top_indices = np.unique(
                tokenized.window_texts[order], return_index=True
            )
            top_windows = tokenized.windows(order[top_indices])
            windows.append(np.where(top_windows < 0, -1, top_windows + offset))
            labels.append(chunk_labels[text_ids])
        self._labels = np.concatenate(labels)
        merged_lookups = {
            table: (
                np.concatenate([lookup[table][0] for lookup in lookups]),
                np.concatenate(
                    [
                        lookup[table][1] + offset
                        for lookup, offset in zip(lookups, word_offsets)
                    ]
                ),
            )
            for table in _EMBEDDING_TABLES
        }
        compacted = _drop_unused_words(
            merged_lookups, word_offsets[-1], np.hstack(windows)
        )
        self._lookups, self._n_words, self._windows = compacted

    def batches(
        self, options: ModelOptions, rng: np.random.Generator
    ) -> Iterator[tuple]:
        max_steps = ceil(options.epochs * len(self._labels) / options.batch_windows)
        for _ in range(min(options.steps, max_steps)):
            indices = rng.integers(len(self._labels), size=options.batch_windows)
            batch = _drop_unused_words(
                self._lookups, self._n_words, self._windows[:, indices]
            )
            yield *batch, self._labels[indices]


def _drop_unused_words(
    lookups: _FeatureLookups, n_words: int, windows: np.ndarray
) -> tuple:
    """Return ``(lookups, n_words, windows)`` reindexed to only the words used in the windows."""
    used_ids, windows = _compact_vocabulary(windows, n_words)
    new_ids = np.full(n_words, -1)
    new_ids[used_ids] = np.arange(len(used_ids))
    reindexed = (
        (table, rows, new_ids[word_ids]) for table, (rows, word_ids) in lookups.items()
    )
    filtered = {
        table: (rows[word_ids >= 0], word_ids[word_ids >= 0])
        for table, rows, word_ids in reindexed
    }
    return filtered, len(used_ids), windows


def _compute_gradients(
    model: ToxicityModel,
    lookups: _FeatureLookups,
    n_words: int,
    windows: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss for a batch."""
    forward = ForwardPass(
        model.weights, model.inputs(lookups, n_words), windows, training=True
    )
    gradients, input_grads = forward.gradients(
        (sigmoid(forward.logits) - labels) / len(labels)
    )
    for (table, (rows, word_ids)), table_grads in zip(
        lookups.items(), np.hsplit(input_grads, 2)
    ):
        gradients[table] = scatter_add_rows(
            rows, table_grads[word_ids], len(model.weights[table])
        )
    return gradients
