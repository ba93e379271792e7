"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Words enter as a learned vector, the mean of learned vectors of their
characters, and the word's log-odds of standing in a toxic training document.
The network reads windows of ``WINDOW`` words that overlap by half, attention
weighs the states within a window, and a document's score is that of its most
toxic window.  Every window of the whole text is scored.

Training in numpy alternates between finding each document's most toxic window
and fitting the network to those windows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.llm.batches import send_few_texts
from velolake.llm.samples import labelled_texts

WINDOW, STRIDE = 24, 12
HIDDEN, WORD_SIZE, CHAR_SIZE = 8, 8, 8
CHARS = 592  # Latin letters and what lies below them; all others count as one

# Labelled documents that a model is fitted on.
TRAINING_ROWS = 3_000

# Words whose inputs a task remembers.
KNOWN_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def window_rows(words: int) -> np.ndarray:
    """Places of the words in each window; -1 fills up the last one."""
    starts = np.arange(0, max(1, words - WINDOW + STRIDE), STRIDE)
    places = starts[:, None] + np.arange(WINDOW)
    return np.where(places < words, places, -1)


class ToxicityNetwork:
    """Parameters and passes of the network."""

    def __init__(self, odds: dict[str, float], seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        size = WORD_SIZE + CHAR_SIZE + 1
        self.words = {w: i + 1 for i, w in enumerate(odds)}
        self.odds = np.array([0.0, *odds.values()], "f4")

        def normal(*shape: int, by: float = 0.1) -> np.ndarray:
            return rng.normal(0, by, shape).astype("f4")

        self.p = {
            "word": normal(len(odds) + 1, WORD_SIZE, by=0.05),
            "char": normal(CHARS, CHAR_SIZE, by=0.05),
            "attend": normal(2 * HIDDEN),
            "out": normal(2 * HIDDEN, by=0.3),
            "bias": np.zeros(1, "f4"),
        }
        for way in "fb":
            self.p |= {f"w{way}": normal(size, 3 * HIDDEN, by=0.3), f"u{way}": normal(HIDDEN, 3 * HIDDEN, by=0.2), f"c{way}": np.zeros(3 * HIDDEN, "f4")}

    def characters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Character numbers of all words in a row, and where each word starts."""
        flat = np.frombuffer("".join(words).encode("utf-32-le", "replace"), "<u4")
        return np.where(flat < CHARS, flat, 0), np.cumsum([0, *map(len, words[:-1])])

    def inputs(self, words: list[str]) -> np.ndarray:
        """The input vector of each word."""
        numbers = np.array([self.words.get(w, 0) for w in words])
        chars, starts = self.characters(words)
        means = np.add.reduceat(self.p["char"][chars], starts) / np.array([[len(w)] for w in words], "f4")
        return np.concatenate([self.p["word"][numbers], means, self.odds[numbers][:, None]], 1).astype("f4")

    def _run(self, way: str, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (steps, windows, HIDDEN) for projected inputs (steps, windows, 3 * HIDDEN)."""
        u, h, states = self.p[f"u{way}"], np.zeros((x.shape[1], HIDDEN), "f4"), np.empty((*x.shape[:2], HIDDEN), "f4")
        for t in range(len(x)) if way == "f" else reversed(range(len(x))):
            hu = h @ u
            gates = _sigmoid(x[t, :, : 2 * HIDDEN] + hu[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            c = np.tanh(x[t, :, 2 * HIDDEN :] + r * hu[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, c, hu[:, 2 * HIDDEN :]))
            h = h + z * (c - h)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention weights, pooled states and logits of each window."""
        e = np.where(filled, states @ self.p["attend"], np.float32(-30))
        a = np.exp(e - e.max(0))
        a /= a.sum(0)
        pooled = np.einsum("tn,tnh->nh", a, states)
        return a, pooled, pooled @ self.p["out"] + self.p["bias"]

    def project(self, inputs: np.ndarray) -> np.ndarray:
        """Inputs of both directions' gates; the last row stands for no word."""
        both = [inputs @ self.p[f"w{way}"] + self.p[f"c{way}"] for way in "fb"]
        return np.concatenate([np.stack(both), np.zeros((2, 1, 3 * HIDDEN), "f4")], 1)

    def logits(self, rows: np.ndarray, projected: np.ndarray) -> np.ndarray:
        """Logit of each window of input rows, -1 for no word."""
        out = []
        for at in range(0, len(rows), 2048):
            part = rows[at : at + 2048].T
            states = np.concatenate([self._run(way, projected[i][part]) for i, way in enumerate("fb")], 2)
            out.append(self._pool(states, part >= 0)[2])
        return np.concatenate(out)

    def gradients(self, words: list[list[str]], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over one window of words per label."""
        n, flat = len(words), [w for some in words for w in some]
        inputs = self.inputs(flat)
        rows = np.full((n, WINDOW), -1)
        rows[np.arange(WINDOW) < np.array([[len(w)] for w in words])] = np.arange(len(flat))
        rows = rows.T
        projected, kept = self.project(inputs), {"f": [], "b": []}
        states = np.concatenate([self._run(way, projected[i][rows], kept[way]) for i, way in enumerate("fb")], 2)
        a, pooled, logit = self._pool(states, rows >= 0)

        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        error = ((_sigmoid(logit) - labels) / n).astype("f4")
        g["out"], g["bias"] = error @ pooled, error.sum(keepdims=True)
        d_pooled = error[:, None] * self.p["out"]
        d_a = np.einsum("nh,tnh->tn", d_pooled, states)
        d_e = a * (d_a - (a * d_a).sum(0))
        g["attend"] = np.einsum("tn,tnh->h", d_e, states)
        d_states = a[:, :, None] * d_pooled + d_e[:, :, None] * self.p["attend"]
        d_inputs = np.zeros_like(inputs)
        for i, way in enumerate("fb"):
            d_h = np.zeros((n, HIDDEN), "f4")
            u, d_x = self.p[f"u{way}"], np.zeros((WINDOW, n, 3 * HIDDEN), "f4")
            for t, h, z, r, c, hc in reversed(kept[way]):
                d_h = d_h + d_states[t, :, i * HIDDEN : (i + 1) * HIDDEN]
                d_c = d_h * z * (1 - c * c)
                d_z, d_r = d_h * (c - h) * z * (1 - z), d_c * hc * r * (1 - r)
                d_x[t] = np.concatenate([d_z, d_r, d_c], 1)
                d_hu = np.concatenate([d_z, d_r, d_c * r], 1)
                g[f"u{way}"] += h.T @ d_hu
                d_h = d_h * (1 - z) + d_hu @ u.T
            d_x = d_x[rows >= 0]
            used = rows[rows >= 0]
            g[f"w{way}"], g[f"c{way}"] = inputs[used].T @ d_x, d_x.sum(0)
            d_inputs[used] += d_x @ self.p[f"w{way}"].T
        np.add.at(g["word"], [self.words.get(w, 0) for w in flat], d_inputs[:, :WORD_SIZE])
        lengths = np.array([len(w) for w in flat])
        per_char = np.repeat(d_inputs[:, WORD_SIZE:-1] / lengths[:, None], lengths, 0)
        np.add.at(g["char"], self.characters(flat)[0], per_char)
        return g

    def fit(self, texts: list[list[str]], labels: np.ndarray, rounds: int = 3, passes: int = 5, batch: int = 128, rate: float = 0.01) -> None:
        """Fit to each document's most toxic window, found anew in every round."""
        rng, step = np.random.default_rng(5), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        flat = list(dict.fromkeys(w for t in texts for w in t))
        place = {w: i for i, w in enumerate(flat)}
        numbers = [np.array([place[w] for w in t]) for t in texts]
        odds = np.array([self.odds[self.words.get(w, 0)] for w in flat])
        windows = [np.where(r >= 0, n[r], -1) for n, r in zip(numbers, (window_rows(len(t)) for t in texts))]
        all_rows, owners = np.concatenate(windows), np.repeat(np.arange(len(texts)), [len(w) for w in windows])
        for turn in range(rounds):
            if turn:
                scores = self.logits(all_rows, self.project(self.inputs(flat)))
            else:
                scores = np.where(all_rows >= 0, odds[all_rows], -9).max(1)
            # Sorted by document and score, a document's last window is its most toxic one.
            order = np.lexsort((scores, owners))
            last = order[np.flatnonzero(np.diff(owners, append=len(texts)))]
            chosen = [[flat[i] for i in row if i >= 0] for row in all_rows[last]]
            for _ in range(passes):
                order = rng.permutation(len(chosen))
                for at in range(0, len(order), batch):
                    some = order[at : at + batch]
                    g = self.gradients([chosen[i] for i in some], labels[some])
                    step += 1
                    for k, p in self.p.items():
                        first[k] += 0.1 * (g[k] - first[k])
                        second[k] += 0.01 * (g[k] ** 2 - second[k])
                        p -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)


def train_texts(found: list[tuple[str, int]]) -> ToxicityNetwork | None:
    """A network fitted on (text, label) pairs; None if no text has words."""
    texts = [(_WORD.findall(t.lower()), int(label)) for t, label in found]
    texts = [(w, label) for w, label in texts if w]
    if not texts:
        return None
    toxic, clean = Counter(), Counter()
    for words, label in texts:
        (toxic if label else clean).update(set(words))
    n_toxic = sum(label for _, label in texts)
    prior = np.log((n_toxic + 1) / (len(texts) - n_toxic + 1))
    odds = {w: float(np.log((toxic[w] + 0.5) / (clean[w] + 0.5)) - prior) / 4 for w in toxic | clean if toxic[w] + clean[w] >= 4}
    network = ToxicityNetwork(odds)
    network.fit([w for w, _ in texts], np.array([label for _, label in texts], "f4"))
    return network


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityNetwork | None:
    """A network fitted on the whole texts of at most ``rows`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and label, 1 for toxic.
    None if there is nothing to learn from.
    """
    return train_texts(labelled_texts(docs, labels, rows))


class Scorer:
    """Scores whole texts and remembers the inputs of words that it has seen."""

    def __init__(self, network: ToxicityNetwork) -> None:
        self.network, self.rows = network, {}
        self.projected = np.zeros((2, 1, 3 * HIDDEN), "f4")

    def _learn(self, words: set[str]) -> None:
        if len(self.rows) + len(words) > KNOWN_WORDS:
            self.__init__(self.network)
        new = sorted(words - self.rows.keys())
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            more = self.network.project(self.network.inputs(new))
            self.projected = np.concatenate([self.projected[:, :-1], more], 1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; 0 without words."""
        words = [_WORD.findall((t or "").lower()) for t in texts]
        self._learn(set().union(*words))
        windows, owners = [], []
        for i, some in enumerate(words):
            if some:
                rows = np.fromiter(map(self.rows.__getitem__, some), "i8", len(some))
                places = window_rows(len(some))
                windows.append(np.where(places >= 0, rows[places], -1))
                owners.append(np.full(len(places), i))
        worst = np.full(len(texts), -np.inf)
        if windows:
            np.maximum.at(worst, np.concatenate(owners), self.network.logits(np.concatenate(windows), self.projected))
        return np.where(np.isinf(worst), 0.0, _sigmoid(np.where(np.isinf(worst), 0, worst)))


def score(docs: DataFrame, network: ToxicityNetwork | None) -> DataFrame:
    """``docs`` plus ``toxicity``, from 0 to 1.

    Texts without words score 0, as do all texts if there was nothing to learn
    from.  A column of ``docs`` named ``toxicity`` is replaced.
    """
    send_few_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value) if shared.value else None
        for texts in batches:
            few = [texts[at : at + 128].tolist() for at in range(0, len(texts), 128)]
            yield pd.Series(np.concatenate([scorer.scores(t) if scorer else np.zeros(len(t)) for t in few]))

    return docs.withColumn("toxicity", toxicity("text"))
