"""Personal data in whole texts: patterns first, then a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
in their usual forms.  Others stand in forms that no pattern accepts: a phone
number without its plus, an IP address with dashes, a mail address cut short.
The random field labels all numbers and addresses of a document together.  Each
has a potential of its own, from its digits, its marks and the word before it.
Neighbours share a potential, and so do distant mentions that repeat each
other, so that a clear mention settles an unclear one.  Loopy belief
propagation finds the marginals.

What the patterns find is observed and stays; the field only adds to it.  It is
trained on a bounded sample of documents in which the patterns give the labels.
The features leave out what the patterns insist on, such as the plus, which is
how the field learns to recognise the other forms.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm.batches import send_few_texts
from velolake.llm.samples import labelled_texts

KINDS = ("email", "ip", "card", "phone")

# Documents that the field is trained on.
TRAINING_ROWS = 4_000

# How sure the field must be of a mention that no pattern accepts.
SURE = 0.8

# The forms of the four kinds.
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# What else may mention one of them.
_NUMBER = re.compile(r"(?<![A-Za-z0-9])\(?[0-9][\x20().0-9-]{5,40}[0-9](?![A-Za-z0-9])")
_HOST = re.compile(r"[A-Za-z0-9-]{1,63}")
_DIGIT = re.compile(r"[0-9]")
_WORD_BEFORE = re.compile(r"([^\W\d_]+)\W{0,3}$")

# Digits at the end of a number by which two mentions count as similar.
SAME_DIGITS = 9

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses from left to right; each at sign is looked at once, so long runs cost no more."""
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            after = domain.end()
            yield "email", start, after
        at = text.find("@", max(after, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all mentions in their usual forms, by start, then kind."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _short_addresses(text: str) -> Iterator[tuple[int, int]]:
    at = text.find("@")
    while at >= 0:
        start = at
        while start > max(0, at - 64) and text[start - 1] in _LOCAL_PART:
            start -= 1
        host = _HOST.match(text, at + 1)
        if start < at and host:
            yield start, host.end()
        at = text.find("@", at + 1)


def other_mentions(text: str, known: list[Span]) -> list[Span]:
    """Numbers and addresses in unusual forms that overlap no known span; their kind is open."""
    numbers = (m.span() for m in _NUMBER.finditer(text)) if _DIGIT.search(text) else ()
    found: list[Span] = []
    at, covered = 0, 0
    for start, end in sorted([*numbers, *_short_addresses(text)]):
        # Known spans stand by their start, so all that begin before this mention's end are looked at once.
        while at < len(known) and known[at][1] < end:
            covered, at = max(covered, known[at][2]), at + 1
        if covered <= start and (not found or found[-1][2] <= start):
            found.append(("", start, end))
    return found


def likeness_key(mention: str) -> str | None:
    """Mentions with the same key repeat each other."""
    if "@" in mention:
        local, _, domain = mention.lower().partition("@")
        return f"{local}@{domain.split('.')[0]}"
    digits = _digits(mention)
    return digits[-SAME_DIGITS:] if len(digits) >= SAME_DIGITS else None


def features(text: str, start: int, end: int) -> list[str]:
    """What tells a mention's kind, but for the marks that the patterns insist on."""
    mention, before = text[start:end], _WORD_BEFORE.search(text[max(0, start - 24) : start])
    found = [f"after {before[1].lower()}"] if before else []
    if "@" in mention:
        return [*found, "address"]
    digits, parts = _digits(mention), re.findall("[0-9]+", mention)
    found += [f"{len(digits)} digits", f"{len(parts)} parts", f"{'()' if '(' in mention else ''}{'-' if '-' in mention else ''}"]
    if 14 <= len(digits) <= 19:
        found.append(f"check digit {luhn(digits)}")
    if len(parts) == 4:
        found.append(f"octets {all(len(p) <= 3 and int(p) <= 255 for p in parts)}")
    return found


def fit_weights(rows: list[list[str]], labels: list[int], steps: int = 150, rate: float = 0.1) -> dict[str, np.ndarray]:
    """Weights per feature and label of a softmax over labels, kept small where few rows speak for them."""
    place = {name: i for i, name in enumerate(sorted({f for row in rows for f in row}), 1)}
    at = np.zeros((len(rows), max(map(len, rows), default=0) + 1), "i8")  # place 0 is in every row
    for i, row in enumerate(rows):
        at[i, : len(row)] = [place[f] for f in row]
    weights = np.zeros((len(place) + 1, 5))
    first, second, wanted = np.zeros_like(weights), np.zeros_like(weights), np.eye(5)[labels]
    used = at[:, :-1] > 0
    for step in range(1, steps + 1 if rows else 1):
        logits = weights[0] + (weights[at[:, :-1]] * used[:, :, None]).sum(1)
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = odds / odds.sum(1, keepdims=True) - wanted
        slope = weights.copy()  # of half the squared weights
        slope[0] += error.sum(0)
        np.add.at(slope, at[:, :-1][used], np.repeat(error, used.sum(1), 0))
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return {"": weights[0]} | {name: weights[i] for name, i in place.items()}


class SkipChainField:
    """Labels 0 (none) and 1 to 4 (``KINDS``) over the mentions of a document."""

    def __init__(self, weights: dict[str, np.ndarray], neighbours: np.ndarray, repeats: np.ndarray) -> None:
        self.weights, self.neighbours, self.repeats = weights, neighbours, repeats

    @classmethod
    def train(cls, texts: Iterable[str]) -> SkipChainField:
        """Fit the mentions' own potentials, and count how labels fall on neighbours and repeated mentions.

        A mention in an unusual form counts as none, unless it repeats one
        that a pattern accepts: then its label is open.
        """
        rows, wanted = [], []
        near, again = np.full((5, 5), 1.0), np.full(2, 1.0)
        again[1] += 20  # before any are seen, repeated mentions are taken to agree
        for text in texts:
            known = pattern_spans(text)
            mentions = sorted(known + other_mentions(text, known), key=lambda s: s[1])
            labels = [KINDS.index(kind) + 1 if kind else 0 for kind, *_ in mentions]
            keys = [likeness_key(text[start:end]) for _, start, end in mentions]
            accepted = {key for key, label in zip(keys, labels) if label} - {None}
            seen: dict[str, int] = {}
            for i, (label, key, (_, start, end)) in enumerate(zip(labels, keys, mentions)):
                if label or key not in accepted:
                    rows.append(features(text, start, end))
                    wanted.append(label)
                if i:
                    near[labels[i - 1], label] += 1
                if label and key:
                    if key in seen:
                        again[int(seen[key] == label)] += 1
                    seen[key] = label
        expected = near.sum(1, keepdims=True) * near.sum(0) / near.sum()
        log_near = np.log(near / expected).clip(-0.5, 0.5)
        return cls(fit_weights(rows, wanted), log_near, np.eye(5) * min(4.0, np.log(again[1] / again[0])))

    def own_potential(self, text: str, start: int, end: int) -> np.ndarray:
        """Log-odds of each label for a mention by itself; bounded, so that other mentions can still settle it."""
        total = sum((self.weights[f] for f in features(text, start, end) if f in self.weights), self.weights[""])
        return (total - total[0]).clip(-2.5, 4)

    def marginals(self, text: str, mentions: list[Span], rounds: int = 10) -> np.ndarray:
        """Probability of each label for each mention, by loopy belief propagation."""
        own = np.zeros((len(mentions), 5))
        edges: list[tuple[int, int, np.ndarray]] = [(i, i + 1, self.neighbours) for i in range(len(mentions) - 1)]
        groups: dict[str, list[int]] = defaultdict(list)
        for i, (kind, start, end) in enumerate(mentions):
            # A mention in its usual form is observed.
            own[i] = np.where(np.arange(5) == KINDS.index(kind) + 1, 0, -30) if kind else self.own_potential(text, start, end)
            if key := likeness_key(text[start:end]):
                groups[key].append(i)
        for same in groups.values():
            first = next((i for i in same if mentions[i][0]), same[0])
            # Each mention is tied to the first usual one and to the one before it.
            edges += [(*pair, self.repeats) for pair in {(first, i) for i in same if i != first} | {*zip(same, same[1:])} - {(i, first) for i in same}]
        ends = np.array([(a, b) for a, b, _ in edges], "i8").reshape(-1, 2)
        source, target = np.concatenate([ends, ends[:, ::-1]]).T
        shared = np.array([p for *_, p in edges] + [p.T for *_, p in edges]).reshape(-1, 5, 5)
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), 5))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + shared, 1)
            messages = 0.5 * messages + 0.5 * (sent - sent.max(1, keepdims=True))
        np.add.at(own, target, messages)
        own = np.exp(own - own.max(1, keepdims=True))
        return own / own.sum(1, keepdims=True)

    def added_spans(self, text: str, known: list[Span]) -> list[Span]:
        """Mentions in unusual forms that the field is sure of, given all mentions of the document."""
        others = other_mentions(text, known)
        if not others:
            return []
        mentions = sorted(known + others, key=lambda s: s[1])
        likely = self.marginals(text, mentions)
        return [(KINDS[p.argmax() - 1], a, b) for (kind, a, b), p in zip(mentions, likely) if not kind and p.argmax() and p.max() >= SURE]


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> SkipChainField:
    """A field trained on at most ``rows`` whole documents (doc_id, text)."""
    chosen = docs.select("doc_id", F.lit(0).alias("label"))
    return SkipChainField.train(t for t, _ in labelled_texts(docs, chosen, rows))


SPAN = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` plus ``pattern_spans`` and ``all_spans``.

    Spans count code points from 0, their end is exclusive, and they are in
    order of start, then kind as listed in ``KINDS``.  NULL and empty texts
    have none.  Repeated rows get the same spans.  Columns of ``docs`` with one
    of these two names are replaced.
    """
    send_few_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf(f"base {SPAN}, full {SPAN}")
    def spans(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = pattern_spans(text or "")
            more = shared.value.added_spans(text or "", base)
            full = sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
            rows.append([[{"kind": k, "start": a, "end": b} for k, a, b in some] for some in (base, full)])
        return pd.DataFrame(rows, columns=["base", "full"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("pattern_spans", "all_spans")]
    found = docs.select(*kept, spans("text").alias("_spans"))
    return found.select(*kept, F.col("_spans.base").alias("pattern_spans"), F.col("_spans.full").alias("all_spans"))


def redact(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` with every mention of personal data in ``text`` replaced by its kind, such as ``[EMAIL]``."""
    send_few_texts(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            base = pattern_spans(text or "")
            found = sorted(base + shared.value.added_spans(text or "", base), key=lambda s: s[1:])
            pieces, at = [], 0
            for kind, start, end in found:
                if start >= at:
                    pieces += [text[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            out.append("".join([*pieces, text[at:]]) if found else text)
        return pd.Series(out, dtype="object")

    return docs.withColumn("text", clean("text"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
