"""Toxic spans from a linear-chain conditional random field.

Labels say which documents are toxic, not where. Words, and beginnings of
words, that occur in toxic documents and hardly ever in others label the tokens
of a bounded training sample. From those tokens, in pieces of ``CHAIN``, the chain
learns which forms are toxic and how toxic words follow each other. Every token of every document then
gets its marginal probability by the forward-backward algorithm; a document
scores as high as its most likely toxic token, and the likely tokens are its
offending spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import accumulate
from math import exp
from sys import intern
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import whole_text

SAMPLE_PER_CLASS = 800  # labelled documents read for training, of each class
REJECT_SCORE = 0.3
SPAN_SCORE = 0.5
CHAIN = 128              # tokens in one piece of a text that training learns from
KNOWN_WORDS = 300_000    # words whose weights a worker remembers
_TOKEN = re.compile(r"[^\W\d_]+")
_STEMS = (3, 4, 5, 6)


#: Word weights by tagger, kept for all tasks that a worker process runs.
_WORD_WEIGHTS: dict[str, dict[str, float]] = {}


def tokens(text: str) -> list[str]:
    return _TOKEN.findall(text.lower())


def word_features(word: str) -> list[str]:
    return [word + "$", *(word[:n] for n in _STEMS if len(word) >= n)]


def _layout(lengths: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Cell of each token in a (step, chain) matrix for training, and its shape."""
    chains = -(-lengths // CHAIN)
    first = np.cumsum(chains) - chains
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    n = int(chains.sum())
    return within % CHAIN * n + np.repeat(first, lengths) + within // CHAIN, CHAIN, n


def _messages(odds: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages as odds of toxic against not.

    ``odds`` holds what each token says by itself, ``move[i, j]`` the weight of
    going from i to j; cells after a chain's end hold 0 and are never toxic.
    """
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    forward[0] = odds[0]
    for t in range(1, len(odds)):
        before = forward[t - 1]
        forward[t] = odds[t] * (move[0, 1] + before * move[1, 1]) / (move[0, 0] + before * move[1, 0])
    for t in range(len(odds) - 2, -1, -1):
        after = odds[t + 1] * backward[t + 1]
        backward[t] = (move[1, 0] + move[1, 1] * after) / (move[0, 0] + move[0, 1] * after)
    return forward, backward


@dataclass
class SpanTagger:
    """A trained chain: the weight of each word form and of each transition."""
    weights: dict[str, float]
    bias: float
    move: np.ndarray
    key: str = field(default_factory=lambda: uuid4().hex)

    def _odds(self, words: list[str]) -> list[float]:
        """What each word says by itself, as odds of toxic against not."""
        if self.key not in _WORD_WEIGHTS:
            _WORD_WEIGHTS.clear()
        known, weights = _WORD_WEIGHTS.setdefault(self.key, {}), self.weights
        if len(known) > KNOWN_WORDS:
            known.clear()
        for w in [w for w in words if w not in known]:
            weight = self.bias + sum(weights.get(f, 0.0) for f in word_features(w))
            known[w] = exp(min(max(weight, -30.0), 30.0))
        return [known[w] for w in words]

    def marginals(self, words: list[str]) -> list[float]:
        """Probability that each token of a text is toxic. The text is one chain,
        however long it is."""
        (stay, enter), (leave, remain) = self.move.tolist()
        odds = self._odds(words)
        forward = accumulate(odds, lambda before, own: own * (enter + before * remain) / (stay + before * leave))
        # the chain as seen from its end; what a token says by itself counts once
        after = [1.0]
        for own in odds[:0:-1]:
            told = own * after[-1]
            after.append((leave + remain * told) / (stay + enter * told))
        after.reverse()
        return [(joint := f * b) / (1 + joint) for f, b in zip(forward, after)]


def _support(docs: Iterable[list[str]]) -> Counter:
    """In how many documents each word form occurs, or in front of how many
    different words if that is less: copies of one text are no evidence."""
    in_docs, contexts = Counter(), set()
    for d in docs:
        in_docs.update({f for w in set(d) for f in word_features(w)})
        contexts.update(zip(d, [*d[1:], ""], strict=True))
    before = Counter(f for w, _ in contexts for f in word_features(w))
    return Counter({f: min(n, before[f]) for f, n in in_docs.items()})


def toxic_forms(toxic: Iterable[list[str]], clean: Iterable[list[str]]) -> set[str]:
    """Word forms that mark toxic documents, given as lists of tokens.

    A form counts if hardly any clean document has it and enough toxic ones do.
    Enough is where chance is ruled out: forms that mark clean documents in the
    same way are all due to chance or topic, so the bar rises until almost no such
    form is left.
    """
    a, b = _support(toxic), _support(clean)
    marks = [n for f, n in a.items() if b[f] <= 0.02 * n]
    chance = [n for f, n in b.items() if a[f] <= 0.02 * n]
    bar = next(s for s in range(3, max([1, *marks, *chance]) + 4)
               if sum(n >= s for n in chance) <= 0.002 * sum(n >= s for n in marks))
    return {f for f, n in a.items() if n >= bar and b[f] <= 0.02 * n}


def train_tagger(texts: list[str], toxic: list[bool], steps: int = 50) -> SpanTagger:
    """Fit the chain to whole labelled texts, on the Spark driver: the sample is
    bounded by ``SAMPLE_PER_CLASS``. Without both classes nothing is toxic."""
    docs = [[intern(w) for w in tokens(t)] for t in texts]
    each = min(sum(toxic), len(toxic) - sum(toxic))
    bad = toxic_forms([d for d, y in zip(docs, toxic, strict=True) if y][:each],
                      [d for d, y in zip(docs, toxic, strict=True) if not y][:each])
    if not bad:
        return SpanTagger({}, -30.0, np.ones((2, 2)))
    index: dict[str, int] = {}
    at = np.array([index.setdefault(w, len(index)) for d in docs for w in d])
    lengths = np.array([len(d) for d in docs])
    features: dict[str, int] = {}
    rows, columns = [], []
    for w, i in index.items():
        for f in word_features(w):
            rows.append(i)
            columns.append(features.setdefault(f, len(features)))
    rows, columns = np.array(rows), np.array(columns)
    is_bad = np.array([any(f in bad for f in word_features(w)) for w in index])
    label = is_bad[at] & np.repeat(np.array(toxic), lengths)
    cells, steps_in, n = _layout(lengths)
    real = np.zeros(steps_in * n)
    real[cells] = 1
    y = np.zeros(steps_in * n)
    y[cells] = label
    y, real = y.reshape(steps_in, n), real.reshape(steps_in, n)
    seen = np.array([[((1 - y[:-1]) * (1 - y[1:]) * real[1:]).sum(), ((1 - y[:-1]) * y[1:]).sum()],
                     [(y[:-1] * (1 - y[1:]) * real[1:]).sum(), (y[:-1] * y[1:]).sum()]])

    # parameters: one weight per feature, the bias, and the two moves into toxic
    size = len(features)
    w, m, v = np.zeros(size + 3), np.zeros(size + 3), np.zeros(size + 3)
    w[size] = -4.0
    scale = max(1.0, label.sum())
    for step in range(1, steps + 1):
        word = w[size] + np.bincount(rows, w[columns], len(index))
        odds = np.zeros(steps_in * n)
        odds[cells] = np.exp(np.clip(word[at], -30, 30))
        odds = odds.reshape(steps_in, n)
        move = np.exp(np.array([[0, w[size + 1]], [0, w[size + 2]]]))
        forward, backward = _messages(odds, move)
        joint = (forward * backward).ravel()[cells]
        error = np.bincount(at, joint / (1 + joint) - label, len(index))
        after = odds[1:] * backward[1:]
        pair = np.stack([np.ones_like(after), move[0, 1] * after, forward[:-1], forward[:-1] * move[1, 1] * after])
        pair = (pair / pair.sum(0) * real[1:]).sum((1, 2)).reshape(2, 2)
        gradient = np.concatenate([np.bincount(columns, error[rows], size), [error.sum()],
                                   (pair - seen)[:, 1]]) / scale + 1e-4 * w
        m, v = 0.8 * m + 0.2 * gradient, 0.95 * v + 0.05 * gradient**2
        w -= 0.3 * (m / (1 - 0.8**step)) / (np.sqrt(v / (1 - 0.95**step)) + 1e-6)
    strong = np.abs(w[:size]) > 0.01
    return SpanTagger({f: float(w[i]) for f, i in features.items() if strong[i]}, float(w[size]),
                      np.exp(np.array([[0, w[size + 1]], [0, w[size + 2]]])))


def in_held_out_fold(id_col: str | Column) -> Column:
    """Documents whose labels training never sees: a quarter, by their id."""
    column = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> SpanTagger:
    """Train on a sample of labelled documents outside the held-out fold: the
    ``per_class`` toxic and clean ones that come first by a hash of their id.
    Labels that are null, or that contradict each other, are left out."""
    known = (labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").filter(~in_held_out_fold("doc_id"))
             .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
             .filter("toxic = most").select("doc_id", "toxic"))
    sample = None
    for label in (0, 1):
        first = known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sample = first if sample is None else sample.unionByName(first)
    rows = (docs.select("doc_id", whole_text("text").alias("text")).join(F.broadcast(sample), "doc_id")
            .dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    return train_tagger([r["text"] for r in rows], [r["toxic"] == 1 for r in rows])


def toxicity(tagger: SpanTagger, text: Column) -> Column:
    """A struct of score, n_toxic and spans (start:end in code points) for the
    texts of a column. Texts without words score 0."""
    shared = tagger

    @F.pandas_udf("score double, n_toxic long, spans string")
    def score(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            own = shared.marginals(tokens(text))
            best, spans = max(own, default=0.0), []
            if best >= SPAN_SCORE:
                places = [m.span() for m in _TOKEN.finditer(text)]
                if len(places) != len(own):  # lower case changed the number of letters
                    places = [m.span() for m in _TOKEN.finditer(text.lower())]
                spans = [f"{a}:{b}" for (a, b), p in zip(places, own, strict=True) if p >= SPAN_SCORE]
            out.append((best, len(spans), ",".join(spans)))
        return pd.DataFrame(out, columns=["score", "n_toxic", "spans"])

    return score(text)


def score_documents(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """One row per input row: doc_id, held_out, score, predicted (1 from
    ``REJECT_SCORE`` on), n_toxic, spans. Null texts count as empty."""
    return (docs.select("doc_id", toxicity(tagger, whole_text("text")).alias("t"))
            .select("doc_id", in_held_out_fold("doc_id").alias("held_out"), "t.score",
                    (F.col("t.score") >= REJECT_SCORE).cast("int").alias("predicted"), "t.n_toxic", "t.spans"))


def without_toxic(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, with all their columns."""
    return docs.filter(toxicity(tagger, whole_text("text"))["score"] < REJECT_SCORE)
