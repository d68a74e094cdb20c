"""Tell the language of texts with a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length, each filter keeps its
strongest response in the window, and a softmax over these gives the languages'
probabilities.  The network is trained with numpy on the driver, from a bounded sample
of labelled texts; every window of every text is then judged in the executors' tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of a window, a power of two.  Windows of a text follow each other; the last one is filled up with spaces.
WINDOW = 256
#: Labelled texts per language that the network learns from, at most.
TEXTS_PER_LANGUAGE = 512
#: Windows that each of these texts gives to a pass of the training, drawn anew from the whole text.
WINDOWS_A_PASS = 4
WIDTHS, FILTERS, EMBEDDING = (2, 3, 4), 16, 8
UNKNOWN = "und"
JUDGED = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
#: ASCII characters that are no letters say nothing about the language and read as spaces.
PLAIN = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def windows_of(text: str, size: int = WINDOW) -> np.ndarray:
    """The whole text, lower-cased, as rows of ``size`` bytes."""
    data = text.lower().encode("utf-8", "replace").translate(PLAIN)
    rows = max(1, -(-len(data) // size))
    return np.frombuffer(data.ljust(rows * size), np.uint8).reshape(rows, size)


@dataclass
class ByteNetwork:
    """Weights: a vector per byte, filters per width, and the softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        return cls(languages, draw(256, EMBEDDING) * 4, [draw(w * EMBEDDING, FILTERS) for w in WIDTHS],
                   draw(len(WIDTHS) * FILTERS, len(languages)), np.zeros(len(languages), np.float32))

    def pooled(self, x: np.ndarray) -> np.ndarray:
        """Each filter's strongest response in each window.

        All windows go through one product: the filters are filled up to the greatest width,
        and the last bytes of a window see the first ones of the next.
        """
        widest = max(WIDTHS)
        kernel = np.zeros((widest * EMBEDDING, len(WIDTHS) * FILTERS), np.float32)
        for k, weights in enumerate(self.filters):
            kernel[:len(weights), k * FILTERS:(k + 1) * FILTERS] = weights
        flat = self.embedding.take(np.append(x.ravel(), np.full(widest - 1, 32, np.uint8)), axis=0)
        seen = np.lib.stride_tricks.sliding_window_view(flat.ravel(), widest * EMBEDDING)[::EMBEDDING]
        best = (np.ascontiguousarray(seen) @ kernel).reshape(*x.shape, -1)
        while best.shape[1] > 1:  # halving is faster than a maximum along the middle axis
            half = best.shape[1] // 2
            best = np.maximum(best[:, :half], best[:, half:])
        return np.maximum(best[:, 0], 0)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        score = self.pooled(x) @ self.out + self.bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def judge(self, text: str) -> tuple[str, float]:
        """The language of a text and its mean probability over the windows, weighted by their letters and signs."""
        x = windows_of(text)
        total, weight = np.zeros(len(self.languages)), 0.0
        for at in range(0, len(x), 32):
            part = x[at:at + 32]
            filled = (part != 32).sum(axis=1)
            total += filled @ self.probabilities(part)
            weight += filled.sum()
        best = int(total.argmax())
        return self.languages[best], float(min(1.0, total[best] / max(weight, 1.0)))


def train(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam on windows of the texts; half of the windows are cut short, as short texts are."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    parts = [windows_of(text) for text in texts]
    x = np.concatenate(parts)
    y = np.repeat([languages.index(label) for label in labels], [len(p) for p in parts])
    text = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    lettered = (x != 32).sum(axis=1) > 4
    x, y, text = x[lettered], y[lettered], text[lettered]
    first_window = np.searchsorted(text, text)
    net = ByteNetwork.new(languages, rng)
    share = np.bincount(y, minlength=len(languages)) / max(len(y), 1)
    weight = (1 / np.maximum(share, 1e-6) / len(languages)).astype(np.float32)
    params = [net.embedding, *net.filters, net.out, net.bias]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for epoch in range(epochs):
        order = np.lexsort((rng.random(len(x)), text))
        order = rng.permutation(order[np.arange(len(x)) - first_window < WINDOWS_A_PASS])
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            xb, yb = x[rows].copy(), y[rows]
            cut = rng.integers(8, 2 * WINDOW, len(rows))
            xb[np.arange(WINDOW)[None, :] >= cut[:, None]] = 32
            grads = _gradients(net, xb, yb, weight[yb])
            step += 1
            rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * m / (np.sqrt(v) + 1e-8)
    return net


def _gradients(net: ByteNetwork, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    n = len(x)
    rows = np.arange(n)[:, None]
    pooled, seen = [], []
    for width, weights in zip(WIDTHS, net.filters):
        windows = np.lib.stride_tricks.sliding_window_view(x, width, axis=1)
        response = net.embedding[windows].reshape(n, windows.shape[1], -1) @ weights
        at = response.argmax(axis=1)
        pooled.append(np.take_along_axis(response, at[:, None, :], 1)[:, 0])
        seen.append(windows[rows, at])  # the bytes under each filter's strongest response
    hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
    score = hidden @ net.out + net.bias
    score = np.exp(score - score.max(axis=1, keepdims=True))
    error = score / score.sum(axis=1, keepdims=True)
    error[np.arange(n), y] -= 1
    error *= weight[:, None] / n
    back = (error @ net.out.T) * (hidden > 0)
    to_embedding, to_filters = np.zeros_like(net.embedding), []
    for k, (width, weights) in enumerate(zip(WIDTHS, net.filters)):
        part = back[:, k * FILTERS:(k + 1) * FILTERS]
        vectors = net.embedding[seen[k]].reshape(n, FILTERS, -1)
        to_filters.append(np.einsum("nf,nfd->df", part, vectors))
        spread = part[:, :, None, None] * weights.T.reshape(1, FILTERS, width, EMBEDDING)
        np.add.at(to_embedding, seen[k], spread.astype(np.float32))
    return [to_embedding, *to_filters, hidden.T @ error, error.sum(axis=0)]


def labelled_sample(docs: DataFrame) -> pd.DataFrame:
    """Up to ``TEXTS_PER_LANGUAGE`` whole texts of each language.

    ``lang`` is taken to have few distinct values.  The texts are chosen by hash: of each
    language and hash bucket, the row with the smallest hash.
    """
    h = F.xxhash64("doc_id", F.lit("sample"))
    labelled = docs.where("lang is not null and text is not null")
    chosen = labelled.groupBy("lang", F.pmod(h, F.lit(TEXTS_PER_LANGUAGE)).alias("bucket")).agg(F.min(h).alias("chosen"))
    return labelled.join(F.broadcast(chosen.select(F.col("lang").alias("of"), "chosen")),
                         (F.col("of") == F.col("lang")) & (F.col("chosen") == h)) \
        .groupBy("lang", "chosen").agg(F.min("text").alias("text")) \
        .orderBy("lang", "chosen").toPandas()


def learn(docs: DataFrame) -> ByteNetwork:
    """A network for the languages that label ``docs`` (``doc_id``, ``text``, ``lang``).

    Rows without text or label teach nothing.  Without any labelled text there is no
    language to learn and every text is ``und``.
    """
    sample = labelled_sample(docs)
    if sample.empty:
        return ByteNetwork.new([UNKNOWN], np.random.default_rng(0))
    return train(sample["text"].tolist(), sample["lang"].tolist())


def identify(text: Column, network: ByteNetwork) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for whole texts; null and letterless texts are ``und`` with 0."""
    @F.pandas_udf(JUDGED)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([network.judge(t) if t and any(map(str.isalpha, t)) else (UNKNOWN, 0.0) for t in batch],
                               columns=["lang", "score"])
    return judge.asNondeterministic()(text)  # so that no filter makes Spark judge every text twice


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are text in some language, with all their columns.

    Rows that get no language (null texts and texts without a letter) go.  The network
    learns from the labels in ``docs`` itself; a missing label is filled with its prediction.
    Without any label there is nothing to learn: ``lang`` stays null, and only texts without a letter go.
    """
    network = learn(docs)
    judged = docs.select(F.struct(*docs.columns).alias("doc"), identify(F.col("text"), network).alias("found"))
    told = F.nullif("found.lang", F.lit(UNKNOWN))
    return judged.where(told.isNotNull() if network.languages != [UNKNOWN] else F.col("found.score") > 0) \
        .select(*[F.coalesce("doc.lang", told).alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])
