"""Text quality from compressed sizes.

Two Zstandard dictionaries are built, one from good and one from bad example texts.  A text is compressed with either,
block by block, and the normalised difference of the two sizes tells which kind of text it resembles.  The same is done
with the shape of the text, in which every letter looks alike.  Together with the compression ratios, which give away
texts that repeat themselves, a logistic calibration turns the differences into one score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.common import labelled_sample


# Texts are kept from this score on.
KEEP_FROM = 0.3


@dataclass(frozen=True)
class CompressionParams:
    """Bounds of the fit and of the scoring.

    ``per_class`` texts of each class are fitted on; half of them build the dictionaries, the others calibrate.
    """

    per_class: int = 2000
    dictionary_bytes: int = 112_640
    block_bytes: int = 8192
    level: int = 1
    ridge: float = 1e-3


# The shape of a text: letters, capitals and digits each become one sign; marks and spaces stay.
SHAPE = bytes(
    ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else ord("a") if 97 <= b <= 122 or b >= 128 else b
    for b in range(256)
)


def views(text: str) -> tuple[bytes, bytes]:
    """What is compressed: the text itself, and its shape, which looks alike in all languages."""
    data = text.encode()
    return data, data.translate(SHAPE)


class CompressionModel:
    """For each view a dictionary of good and one of bad texts, and the calibration; picklable for the executors."""

    def __init__(self, good: list[str], bad: list[str], params: CompressionParams):
        self.params = params
        self.dictionaries = [
            [_dictionary([views(t)[v] for t in texts], params) for texts in (good, bad)] for v in range(2)
        ]
        self.mean, self.scale, self.weights = np.zeros(7), np.ones(7), np.zeros(8)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    def compressors(self) -> list[list[zstandard.ZstdCompressor]]:
        if "_compressors" not in self.__dict__:
            options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
            self._compressors = []
            for pair in self.dictionaries:
                known = [zstandard.ZstdCompressionDict(content) for content in pair]
                for k in known:
                    k.precompute_compress(level=self.params.level)
                self._compressors.append([zstandard.ZstdCompressor(dict_data=k, **options) for k in known])
        return self._compressors

    def features(self, text: str) -> list[float]:
        """Size difference and compression ratio of a whole text in either view, and curvature terms."""
        out, step = [], self.params.block_bytes
        for data, pair in zip(views(text), self.compressors(), strict=True):
            blocks = [data[i : i + step] for i in range(0, len(data), step)] or [b""]
            good, bad = (sum(len(c.compress(b)) for b in blocks) for c in pair)
            out += [(bad - good) / (bad + good), np.log(min(good, bad) / max(1, len(data)))]
        return [*out, out[1] ** 2, out[3] ** 2, 1 / (1 + len(text))]

    def score(self, texts: list[str]) -> np.ndarray:
        """Score of each text from 0 (bad) to 1 (good); 0.5 for empty texts, which give no evidence."""
        x = (np.array([self.features(t) for t in texts]).reshape(-1, 7) - self.mean) / self.scale
        scores = 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))
        return np.where([not t for t in texts], 0.5, scores)

    def calibrate(self, texts: list[str], labels: np.ndarray) -> None:
        """Ridge logistic regression by Newton steps; both classes weigh the same."""
        x = np.array([self.features(t) for t in texts])
        weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-9
        x = np.c_[np.ones(len(x)), (x - self.mean) / self.scale]
        w, penalty = np.zeros(x.shape[1]), np.r_[0, np.full(x.shape[1] - 1, self.params.ridge)] * len(x)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
            step = np.linalg.solve(hessian, x.T @ (weight * (p - labels)) + penalty * w)
            w -= step
            if np.abs(step).max() < 1e-8:
                break
        self.weights = w


def _dictionary(data: list[bytes], params: CompressionParams) -> bytes:
    """A Zstandard dictionary of the texts' blocks; their plain bytes where there are too few to build one."""
    samples = [d[i : i + 2048] for d in data for i in range(0, len(d), 2048)]
    try:
        return zstandard.train_dictionary(params.dictionary_bytes, samples, level=params.level).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[: params.dictionary_bytes]


def fit_quality(docs: DataFrame, labels: DataFrame, params: CompressionParams = CompressionParams()) -> CompressionModel:
    """Fit on a bounded sample of ``docs`` that ``labels`` marks 1 (good) or 0 (bad) in column ``quality``.

    With fewer than two usable examples of either class there is nothing to learn: every text then scores 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", params.per_class)
    bad, good = ([t for t, y in sample if t and y == k] for k in (0, 1))
    if min(len(bad), len(good)) < 2:
        return CompressionModel([], [], params)
    return fit_texts(good, bad, params)


def fit_texts(good: list[str], bad: list[str], params: CompressionParams = CompressionParams()) -> CompressionModel:
    """Build the dictionaries from every second text of each class and calibrate on the others."""
    model = CompressionModel(good[::2], bad[::2], params)
    model.calibrate(good[1::2] + bad[1::2], np.repeat([1.0, 0.0], [len(good) // 2, len(bad) // 2]))
    return model


def quality_of(text: F.Column, model: CompressionModel) -> F.Column:
    """Column with the score (0 to 1, higher: better) of every whole text in the column ``text``.

    Only the text counts.  Null and empty texts get 0.5; equal texts get equal scores.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score([t or "" for t in texts]), dtype="float64")

    return score(text)
