"""Language identification with a convolutional network over bytes.

A text is lower-cased and cut into windows of ``WINDOW`` bytes.  Filters of
several widths run over the one-hot bytes of a window, each keeps its greatest
value, and a softmax layer turns these into probabilities.  A document's
probabilities are the means over all of its windows.

Only the position where a filter is greatest gets a gradient, so training in
numpy takes seconds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.batches import send_few_texts
from velolake.llm.samples import labelled_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"

# Labelled documents that a model is fitted on, and characters of all of them together.
TRAINING_ROWS = 1_500
TRAINING_CHARS = 3_000_000

_LETTER = re.compile(r"[^\W\d_]")


def windows(text: str) -> np.ndarray:
    """All windows of a text, the last one filled up with zeros."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), "u1")
    n = max(1, -(-len(data) // WINDOW))
    out = np.zeros(n * WINDOW, "u1")
    out[: len(data)] = data
    return out.reshape(n, WINDOW)


class ByteNetwork:
    """Filters ``(width, 256, FILTERS)`` per width and a softmax layer over their maxima."""

    def __init__(self, languages: list[str], seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype("f4") for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype("f4")
        self.bias = np.zeros(len(languages), "f4")

    def _pooled(self, data: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's greatest value in each window, and where it is."""
        values, places = [], []
        for f in self.filters:
            n = WINDOW - len(f) + 1
            total = f[0][data[:, :n]]
            for j in range(1, len(f)):
                total += f[j][data[:, j : j + n]]
            places.append(total.argmax(1))
            values.append(np.take_along_axis(total, places[-1][:, None], 1)[:, 0])
        return np.concatenate(values, 1), places

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.out + self.bias
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def fit(self, data: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.02) -> None:
        """Minimise cross entropy by Adam over windows ``data`` with language numbers ``labels``."""
        rng, step = np.random.default_rng(5), 0
        params = [*self.filters, self.out, self.bias]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for _ in range(epochs):
            order = rng.permutation(len(data))
            for at in range(0, len(order), batch):
                x, y = data[order[at : at + batch]], labels[order[at : at + batch]]
                pooled, places = self._pooled(x)
                error = self._softmax(pooled)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = np.split(error @ self.out.T, len(WIDTHS), 1)
                grads = []
                for f, place, b in zip(self.filters, places, back):
                    g = np.zeros_like(f)
                    for j in range(len(f)):
                        np.add.at(g[j], (np.take_along_axis(x, place + j, 1), np.arange(FILTERS)[None, :]), b)
                    grads.append(g)
                step += 1
                for p, g, m, v in zip(params, [*grads, pooled.T @ error, error.sum(0)], first, second):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    def pair_tables(self) -> list[list[np.ndarray]]:
        """The filters with two neighbouring bytes looked up at once."""
        tables = []
        for f in self.filters:
            pairs = [(f[j][None, :, :] + f[j + 1][:, None, :]).reshape(65536, FILTERS) for j in range(0, len(f) - 1, 2)]
            tables.append(pairs + [f[-1]] * (len(f) % 2))
        return tables

    def probabilities(self, data: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Language probabilities of each window."""
        out = []
        for at in range(0, len(data), 64):
            x = data[at : at + 64]
            pairs = x[:, :-1].astype("i4") | x[:, 1:].astype("i4") << 8
            pooled = []
            for width, parts in zip(WIDTHS, tables):
                n, total = WINDOW - width + 1, None
                for k, table in enumerate(parts):
                    index = (pairs if len(table) > 256 else x)[:, 2 * k : 2 * k + n]
                    values = table.take(index, axis=0)
                    total = values if total is None else np.add(total, values, out=total)
                pooled.append(total.max(1))
            out.append(self._softmax(np.concatenate(pooled, 1)))
        return np.concatenate(out)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """A network fitted on at most ``rows`` of the labelled documents; None without any.

    ``docs`` has doc_id and text, ``labels`` doc_id and label.  Whole texts are
    learned from; the longer they are, the fewer are taken.
    """
    found = [(t, label) for t, label in labelled_texts(docs, labels, rows, TRAINING_CHARS) if _LETTER.search(t)]
    if not found:
        return None
    languages = sorted({label for _, label in found})
    data = [windows(t) for t, _ in found]
    numbers = np.repeat([languages.index(label) for _, label in found], [len(d) for d in data])
    network = ByteNetwork(languages)
    network.fit(np.concatenate(data), numbers)
    return network


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; false for NULL."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([t is not None and bool(_LETTER.search(t)) for t in texts], dtype=bool)

    return found(text)


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, the probability of that language.

    ``und`` with score 0 stands for texts that are NULL or have no letter, and
    for every text if there was nothing to learn from.  Columns of ``docs``
    with one of these two names are replaced.
    """
    send_few_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)
    tables: list = []

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        if model and not tables:
            tables.extend(model.pair_tables())
        for texts in batches:
            rows = []
            for text in texts:
                if not model or text is None or not _LETTER.search(text):
                    rows.append((UNKNOWN, 0.0))
                    continue
                mean = model.probabilities(windows(text), tables).mean(0)
                rows.append((model.languages[mean.argmax()], min(1.0, float(mean.max()))))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    # Spark would run the network a second time for a later filter on its result.
    guess = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, guess("text").alias("_guess")).select(*kept, "_guess.lang_pred", "_guess.score")
