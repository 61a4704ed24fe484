"""Toxicity of whole texts by a small recurrent network, trained in numpy.

A text is cut into overlapping windows of words.  A word enters as the embedding of its hash and the mean of the
embeddings of its character sequences, so that an unseen form of a known word counts too.  A gated recurrent
unit reads each window forwards and another backwards, attention pools their states, and a logistic unit scores the
window.  A text is as toxic as its most toxic window; in training, that window learns the text's label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.numbering import stored
from cadence.llm.sampling import sample_by_label
from cadence.llm.text import ALPHANUMERIC, LOWER, blocks, text_buffer, words_of

WINDOW = 32
STRIDE = 16
BUCKETS = 1 << 13
WIDTH = 16
STATE = 12
#: Characters of a sequence; a word's first one begins with the place before it.
GRAM = 5
WINDOWS_AT_ONCE = 2048

Parameters = dict[str, np.ndarray]


class Windows:
    """All overlapping windows of some texts, as numbers of distinct words; the last number stands for no word."""

    def __init__(self, texts: pa.Array):
        data, bounds = text_buffer(texts)
        data = LOWER[data]
        words = words_of(data, bounds, ALPHANUMERIC)
        hashes, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.buckets = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        starts, sizes = words.starts[first], words.ends[first] - words.starts[first]
        counts = np.maximum(1, sizes - GRAM + 2)
        self.gram_starts = np.cumsum(counts) - counts
        place = np.arange(int(counts.sum())) - np.repeat(self.gram_starts, counts) - 1
        gram = np.zeros(len(place), np.uint64)
        padded = np.append(data, 0)
        for k in range(GRAM):
            at = place + k
            inside = (at >= 0) & (at < np.repeat(sizes, counts))
            gram = gram * np.uint64(257) + np.where(inside, padded[np.minimum(np.repeat(starts, counts) + at, len(data))] + 1, 0).astype(np.uint64)
        self.grams = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 13)).astype(np.int64)
        self.gram_counts = counts
        per_text = np.where(words.counts > 0, 1 + np.maximum(0, -(-(words.counts - WINDOW) // STRIDE)), 0)
        self.text = np.repeat(np.arange(len(per_text)), per_text)
        ordinal = np.arange(len(self.text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        begin = words.bounds[self.text] + ordinal * STRIDE
        at = begin[:, None] + np.arange(WINDOW)
        number = np.append(number.ravel(), len(hashes))
        self.words = np.where(at < words.bounds[self.text + 1][:, None], number[np.minimum(at, len(number) - 1)], len(hashes))

    def inputs(self, p: Parameters, words: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Features of each distinct word and their projections; only those of ``words`` are filled in, if given."""
        n = len(self.buckets)
        features, projected = np.zeros((n + 1, 2 * WIDTH), np.float32), np.tile(p["bias"], (n + 1, 1))
        own = np.arange(n) if words is None else np.unique(words[words < n])
        if len(own):
            counts = self.gram_counts[own]
            first = np.cumsum(counts) - counts
            gram = self.grams[np.repeat(self.gram_starts[own] - first, counts) + np.arange(int(counts.sum()))]
            features[own, :WIDTH] = p["words"][self.buckets[own]]
            features[own, WIDTH:] = np.add.reduceat(p["characters"][gram], first) / counts[:, None]
            projected[own] += features[own] @ p["input"]
        return features, projected


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(inputs: np.ndarray, u: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """States of a gated recurrent unit over inputs by (step, window, gate)."""
    state, states, trace = np.zeros((inputs.shape[1], STATE), np.float32), [], []
    for x in inputs:
        h = state @ u
        gates = _sigmoid(x[:, :2 * STATE] + h[:, :2 * STATE])
        reset, update = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(x[:, 2 * STATE:] + reset * h[:, 2 * STATE:])
        if keep:
            trace.append((state, reset, update, new, h[:, 2 * STATE:]))
        state = new + update * (state - new)
        states.append(state)
    return np.stack(states), trace


def _read_back(slopes: np.ndarray, trace: list, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the inputs and of ``u``, given those of the states."""
    carried, inputs, du = np.zeros_like(slopes[0]), np.zeros((*slopes.shape[:2], 3 * STATE), np.float32), np.zeros_like(u)
    for t in reversed(range(len(trace))):
        state, reset, update, new, h = trace[t]
        d = slopes[t] + carried
        d_new = d * (1 - update) * (1 - new * new)
        d_update = d * (state - new) * update * (1 - update)
        d_reset = d_new * h * reset * (1 - reset)
        inputs[t] = np.concatenate([d_reset, d_update, d_new], axis=1)
        d_h = np.concatenate([d_reset, d_update, d_new * reset], axis=1)
        du += state.T @ d_h
        carried = d * update + d_h @ u.T
    return inputs, du


def new_parameters(seed: int = 3) -> Parameters:
    r = np.random.default_rng(seed)

    def draw(*shape: int, scale: float = 0.3) -> np.ndarray:
        return (r.standard_normal(shape) * scale).astype(np.float32)

    return {"words": draw(BUCKETS, WIDTH, scale=0.1), "characters": draw(BUCKETS, WIDTH, scale=0.1), "input": draw(2 * WIDTH, 6 * STATE),
            "bias": np.zeros(6 * STATE, np.float32), "forward": draw(STATE, 3 * STATE), "backward": draw(STATE, 3 * STATE),
            "attention": draw(2 * STATE), "out": draw(2 * STATE), "level": np.full(1, -1.0, np.float32)}


def _forward(p: Parameters, projected: np.ndarray, words: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """The log-odds of each window, from the projected inputs of all words."""
    inputs = projected[words.T]
    ahead, trace_a = _read(inputs[:, :, :3 * STATE], p["forward"], keep)
    back, trace_b = _read(inputs[::-1, :, 3 * STATE:], p["backward"], keep)
    states = np.concatenate([ahead, back[::-1]], axis=2)
    weight = states @ p["attention"]
    weight[words.T == len(projected) - 1] = -1e9
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (states * weight[:, :, None]).sum(axis=0)
    return pooled @ p["out"] + p["level"], (states, weight, pooled, trace_a, trace_b)


def _slopes(p: Parameters, data: Windows, features: np.ndarray, projected: np.ndarray, words: np.ndarray, labels: np.ndarray) -> Parameters:
    odds, (states, weight, pooled, trace_a, trace_b) = _forward(p, projected, words, keep=True)
    error = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
    g = {"out": pooled.T @ error, "level": error.sum(keepdims=True)}
    d_pooled = error[:, None] * p["out"]
    d_weight = (states * d_pooled).sum(axis=2)
    d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
    g["attention"] = np.tensordot(d_weight, states, 2)
    d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * p["attention"]
    ahead, g["forward"] = _read_back(d_states[:, :, :STATE], trace_a, p["forward"])
    back, g["backward"] = _read_back(d_states[::-1, :, STATE:], trace_b, p["backward"])
    d_inputs = np.concatenate([ahead, back[::-1]], axis=2).reshape(-1, 6 * STATE)
    number = words.T.ravel()
    used, place = np.unique(number, return_inverse=True)
    own = np.zeros((len(used), 6 * STATE), np.float32)
    np.add.at(own, place.ravel(), d_inputs)
    g["input"], g["bias"] = features[used].T @ own, own.sum(axis=0)
    real = used < len(data.buckets)
    used, d_features = used[real], (own @ p["input"].T)[real]
    g["words"], g["characters"] = np.zeros_like(p["words"]), np.zeros_like(p["characters"])
    np.add.at(g["words"], data.buckets[used], d_features[:, :WIDTH])
    counts = data.gram_counts[used]
    gram = np.repeat(data.gram_starts[used] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
    np.add.at(g["characters"], data.grams[gram], np.repeat(d_features[:, WIDTH:] / counts[:, None], counts, axis=0))
    return g


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 5, batch: int = 64, rate: float = 0.01, seed: int = 3) -> Parameters:
    """Fit the network by Adam.  In the first epoch a text's window is drawn by lot, later it is the most toxic one."""
    p, data, random = new_parameters(seed), Windows(texts), np.random.default_rng(seed)
    mean, square, step = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}, 0
    present = np.unique(data.text)
    for epoch in range(epochs):
        _, projected = data.inputs(p)
        odds = random.random(len(data.text)) if epoch == 0 else np.concatenate(
            [_forward(p, projected, data.words[i:i + WINDOWS_AT_ONCE])[0] for i in range(0, len(data.text), WINDOWS_AT_ONCE)] or [np.zeros(0)])
        order = np.lexsort((-odds, data.text))
        window = order[np.searchsorted(data.text, present)]
        for part in np.array_split(random.permutation(len(present)), max(1, len(present) // batch)):
            if not len(part):
                continue
            words = data.words[window[part]]
            step += 1
            for k, slope in _slopes(p, data, *data.inputs(p, words), words, labels[present[part]]).items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope * slope - square[k])
                p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return p


def score_texts(p: Parameters, texts: pa.Array) -> np.ndarray:
    """Probability of each text that it is toxic: that of its most toxic window, 0 without words."""
    data, scores = Windows(texts), np.zeros(len(texts))
    _, projected = data.inputs(p)
    for i in range(0, len(data.text), WINDOWS_AT_ONCE):
        part = slice(i, i + WINDOWS_AT_ONCE)
        np.maximum.at(scores, data.text[part], _sigmoid(_forward(p, projected, data.words[part])[0]))
    return scores


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = 3000, characters: int = 8000) -> Parameters:
    """Train on texts of ``docs`` for a bounded sample of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Texts enter whole, since a label can rest on any word; those of more than ``characters`` aren't learned from.
    """
    sample = stored(sample_by_label(labels.select("doc_id", "toxic").distinct(), "toxic", texts_per_label))
    rows = (docs.select("doc_id", "text").filter(F.length("text").between(1, characters)).join(F.broadcast(sample), "doc_id")
            .groupBy("toxic", "_slot").agg(F.min("text").alias("text")).orderBy("_slot", "toxic").toArrow())
    return train(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy().astype(np.float32))


def score_toxicity(docs: DataFrame, model: Parameters) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; the whole text counts.  A null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.record_batch([block.column("doc_id"), pa.array(score_texts(shared.value, block.column("text")))], names=["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, "doc_id long, score double")
