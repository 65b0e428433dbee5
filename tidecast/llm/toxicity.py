"""A small convolutional classifier that finds toxic passages in texts of any length.

Words are hashed into a table of embeddings; each word adds the embedding of its first letters, so that inflected and
compound forms of a known word are recognised.  Filters over one, two and three neighbouring words slide over the whole
text, the strongest response of each filter is kept, and a linear layer weighs them.  The network is trained in NumPy.

The cut between toxic and clean is calibrated for each language.  The language is recognised from the text's own
function words, and every language's cut is moved to the same published score.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.common import labelled_sample

# Frequent function words by which a text's language is recognised; a text with none of them belongs to "other".
FUNCTION_WORDS = {
    "en": "the of and to is was for that with this are it be by not from on as at or",
    "de": "der die das und ist nicht ein eine den dem von mit für auf im sich des zu auch als",
    "fr": "le la les des et est une un du dans pour que qui sur au avec par pas ce il",
    "es": "el la los las del y que una un en por con para es al se su como más de",
}
LANGUAGES = (*FUNCTION_WORDS, "other")

# Marks that end a word, as a byte translation to blanks.
WORDS_ONLY = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


@dataclass(frozen=True)
class ToxicityParams:
    """Bounds of the fit, size of the network and the score at which every language's cut is published."""

    per_class: int = 4000
    buckets: int = 2**18
    prefix_letters: int = 4
    min_texts: int = 3
    dimensions: int = 8
    filters: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    epochs: int = 10
    batch_texts: int = 32
    rate: float = 0.05
    decay: float = 1e-4
    cut: float = 0.7
    seed: int = 7


def word_buckets(text: str, params: ToxicityParams) -> np.ndarray:
    """Two buckets for each word, of the whole word and of its first letters; row by row in text order."""
    words = text.lower().encode().translate(WORDS_ONLY).split()
    n = params.prefix_letters
    out = np.empty((len(words), 2), np.int64)
    out[:, 0] = np.fromiter(map(crc32, words), np.int64, len(words)) % params.buckets
    out[:, 1] = np.fromiter((crc32(w[:n], 1) for w in words), np.int64, len(words)) % params.buckets
    return out


class ToxicityModel:
    """The trained network with the cut of each language; a plain holder of arrays that travels to the executors."""

    def __init__(self, params: ToxicityParams):
        rng = np.random.default_rng(params.seed)
        self.params = params
        self.embedding = np.zeros((params.buckets, params.dimensions), np.float32)
        self.kernels = [
            rng.normal(0, 0.3, (w, params.dimensions, params.filters)).astype(np.float32) for w in params.widths
        ]
        self.output = rng.normal(0.3, 0.1, params.filters * len(params.widths)).astype(np.float32)
        self.bias = np.float32(-1.0)
        self.cuts = dict.fromkeys(LANGUAGES, 0.0)
        self.language_of = np.full(params.buckets, -1, np.int8)
        for k, words in enumerate(FUNCTION_WORDS.values()):
            for word in words.split():
                at = crc32(word.encode()) % params.buckets
                self.language_of[at] = k if self.language_of[at] in (-1, k) else -1  # shared words say nothing

    def language(self, buckets: np.ndarray) -> str:
        votes = self.language_of[buckets[:, 0]]
        votes = np.bincount(votes[votes >= 0], minlength=1)
        return LANGUAGES[int(votes.argmax())] if votes.any() else "other"

    def pooled(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter (at least 0) and the word where it begins (-1: none)."""
        params, words = self.params, self.embedding[buckets[:, 0]] + self.embedding[buckets[:, 1]]
        best = np.zeros((len(params.widths), params.filters), np.float32)
        place = np.full(best.shape, -1)
        for k, (width, kernel) in enumerate(zip(params.widths, self.kernels, strict=True)):
            n = len(words) - width + 1
            if n < 1:
                continue
            response = words[:n] @ kernel[0]
            for j in range(1, width):
                response += words[j : j + n] @ kernel[j]
            at = response.argmax(0)
            top = response[at, np.arange(params.filters)]
            best[k], place[k] = np.maximum(top, 0), np.where(top > 0, at, -1)
        return best, place

    def logit(self, buckets: np.ndarray) -> float:
        return float(self.pooled(buckets)[0].ravel() @ self.output + self.bias)

    def score(self, text: str) -> tuple[float, str]:
        """Score from 0 to 1, and the recognised language.  The language's cut has the score ``params.cut``."""
        buckets = word_buckets(text, self.params)
        language = self.language(buckets)
        z = self.logit(buckets) - self.cuts[language] + np.log(self.params.cut / (1 - self.params.cut))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30)))), language


def _start_embedding(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Begin with how much more often each bucket occurs in toxic texts; returns the buckets that may be learned.

    Buckets that occur in few texts keep a zero embedding, so the network can't learn single texts by heart.
    """
    counts = np.zeros((2, model.params.buckets))
    for buckets, label in zip(texts, labels, strict=True):
        counts[int(label), np.unique(buckets)] += 1
    known = counts.sum(0) >= model.params.min_texts
    totals = np.bincount(labels.astype(int), minlength=2)
    odds = np.log((counts[1] + 0.5) / (totals[1] + 1)) - np.log((counts[0] + 0.5) / (totals[0] + 1))
    rng = np.random.default_rng(model.params.seed)
    model.embedding[known] = rng.normal(0, 0.02, (int(known.sum()), model.params.dimensions))
    model.embedding[known, 0] += np.clip(odds[known] - 1, 0, 4)
    for kernel in model.kernels:
        kernel[:, 0] = np.abs(kernel[:, 0])
    return known


def fit_texts(texts: list[str], labels: np.ndarray, params: ToxicityParams = ToxicityParams()) -> ToxicityModel:
    """Train on every text but each fifth, and set the cuts of the languages on all of them."""
    model, rng = ToxicityModel(params), np.random.default_rng(params.seed)
    data = [word_buckets(t, params) for t in texts]
    fitted = np.flatnonzero(np.arange(len(data)) % 5 != 4)
    known = _start_embedding(model, [data[i] for i in fitted], labels[fitted])
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    dense = [*model.kernels, model.output]
    squares = [np.full(a.shape, 1e-2, np.float32) for a in (*dense, model.embedding)]
    for _ in range(params.epochs):
        order = rng.permutation(fitted)
        for start in range(0, len(order), params.batch_texts):
            chosen = order[start : start + params.batch_texts]
            gradients = [params.decay * a for a in dense]
            rows, changes, bias = [], [], 0.0
            for i in chosen:
                best, place = model.pooled(data[i])
                p = 1 / (1 + np.exp(-np.clip(best.ravel() @ model.output + model.bias, -30, 30)))
                error = float(weight[i] * (p - labels[i])) / len(chosen)
                gradients[-1] += error * best.ravel()
                bias += error
                back = (error * model.output).reshape(best.shape)
                for k, width in enumerate(params.widths):
                    hit = np.flatnonzero(place[k] >= 0)
                    for j in range(width):
                        pair = data[i][place[k, hit] + j]
                        gradients[k][j][:, hit] += (model.embedding[pair[:, 0]] + model.embedding[pair[:, 1]]).T * back[k, hit]
                        rows.append(pair)
                        changes.append(back[k, hit, None] * model.kernels[k][j][:, hit].T)
            for a, g, s in zip(dense, gradients, squares, strict=False):
                s += g * g
                a -= params.rate * g / np.sqrt(s)
            model.bias -= np.float32(params.rate * bias)
            if rows:
                pairs, change = np.concatenate(rows), np.concatenate(changes)
                at, where = np.unique(pairs, return_inverse=True)
                total = np.zeros((len(at), params.dimensions), np.float32)
                np.add.at(total, where.reshape(pairs.shape), change[:, None, :])
                total, at = total[known[at]], at[known[at]]
                squares[-1][at] += total * total
                model.embedding[at] -= params.rate * total / np.sqrt(squares[-1][at])
    _set_cuts(model, data, labels)
    return model


def _set_cuts(model: ToxicityModel, data: list[np.ndarray], labels: np.ndarray) -> None:
    """For each language the middle of the widest gap among the cuts with the fewest errors, both classes weighing alike.

    Languages with fewer than twenty texts of either class share the cut of all texts.
    """
    logits = np.array([model.logit(b) for b in data])
    languages = np.array([model.language(b) for b in data])

    def cut(z: np.ndarray, y: np.ndarray) -> float:
        order = np.argsort(z, kind="stable")
        z, y = z[order], y[order]
        missed = np.r_[0, np.cumsum(y == 1)] / max(1, (y == 1).sum())  # toxic texts below the cut
        wrong = np.r_[(y == 0).sum(), (y == 0).sum() - np.cumsum(y == 0)] / max(1, (y == 0).sum())
        edges = np.r_[z[0] - 1, z, z[-1] + 1]
        cost = np.round(missed + wrong, 12)
        best = np.flatnonzero(cost == cost.min())
        widest = best[np.argmax(edges[best + 1] - edges[best])]
        return float((edges[widest] + edges[widest + 1]) / 2)

    overall = cut(logits, labels)
    for language in LANGUAGES:
        own = languages == language
        enough = min((labels[own] == 1).sum(), (labels[own] == 0).sum()) >= 20
        model.cuts[language] = cut(logits[own], labels[own]) if enough else overall


def fit_toxicity(docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()) -> ToxicityModel:
    """Fit on a bounded sample of ``docs`` that ``labels`` marks 1 (toxic) or 0 (clean) in column ``toxic``.

    With fewer than two usable examples of either class there is nothing to learn: every text then scores 0.5.
    """
    sample = [(t, y) for t, y in labelled_sample(docs, labels, "toxic", params.per_class) if t]
    y = np.array([y for _, y in sample], float)
    if min((y == 1).sum(), (y == 0).sum()) < 2:
        model = ToxicityModel(params)
        model.bias = np.float32(0)
        model.cuts = dict.fromkeys(LANGUAGES, float(np.log(params.cut / (1 - params.cut))))
        return model
    return fit_texts([t for t, _ in sample], y, params)


def toxicity_of(text: F.Column, model: ToxicityModel) -> F.Column:
    """Column with the ``score`` (0 to 1) and the recognised ``language`` of every whole text in the column ``text``.

    A text is toxic in its language's calibration where the score reaches ``model.params.cut``.  Only the text counts;
    null and empty texts get the score of a text in which no filter responds.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("score double, language string")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.score(t or "") for t in texts], columns=["score", "language"])

    return score(text)
