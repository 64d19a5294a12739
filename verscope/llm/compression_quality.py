"""Scores text quality by compression.

One zstandard dictionary is trained on good labelled texts and one on bad ones. A text resembles
the side whose dictionary compresses it better, so the difference of both compressed sizes, by
their sum, tells quality. Every piece of a text is compressed on its own: a long text in one run would
soon be compressed by what it holds itself, whatever the dictionary. Logistic regression turns it into a probability; it also sees how far the
text compresses at all, which gives away endless repetition.
"""

from __future__ import annotations

from itertools import pairwise
from zlib import crc32

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verscope.llm.shared import held_out, labelled_sample, per_text, table

#: Labelled documents of each kind that are read for training, about; half of them make the dictionaries.
SAMPLE_DOCS = 3_000
#: Bytes of a piece, about. A dictionary learns from one piece of each text, that may lie anywhere in
#: it; scores use all pieces.
PIECE_BYTES = 2_000
DICTIONARY_BYTES = 110_000
LEVEL = 3
GOOD = 0.3


def piece(text: bytes) -> bytes:
    start = crc32(text) % max(1, len(text) - PIECE_BYTES + 1)
    return text[start : start + PIECE_BYTES]


def pieces(text: bytes) -> list[bytes]:
    """The whole text in pieces of nearly equal size; an empty text is one piece."""
    count = max(1, round(len(text) / PIECE_BYTES))
    cuts = [len(text) * i // count for i in range(count + 1)]
    return [text[start:end] for start, end in pairwise(cuts)]


def dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of what the texts share; their own bytes if they are too few to train one."""
    samples = [piece(text) for text in texts if text]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b" ")


class Sizes:
    """What both dictionaries make of a text, as the inputs of the regression."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.good, self.bad = (
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d)) for d in (good, bad)
        )

    def __call__(self, text: bytes) -> np.ndarray:
        parts = pieces(text)
        good, bad = (sum(len(side.compress(part)) for part in parts) for side in (self.good, self.bad))
        density = np.log((good + 20) / (len(text) + 20))
        return np.array([1.0, 10 * (bad - good) / (bad + good), density, density * density])


def logistic(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))


def regression(inputs: np.ndarray, labels: np.ndarray, decay: float = 1.0) -> np.ndarray:
    """Weights by Newton's method; `decay` keeps them finite where the labels can be told apart."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        p = logistic(weights, inputs)
        slope = inputs.T @ (labels - p) - decay * weights
        weights += np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + decay * np.eye(len(weights)), slope)
    return weights


def scored(docs: DataFrame, keep: list[str], sample: list[tuple[bytes, int]], prior: float) -> DataFrame:
    """The columns to keep and `score`: how likely a text is good, from 0 to 1.

    `prior` is the share of good texts where scores apply; the sample may hold another. A null or
    empty text is scored like any other. Without any labels every text has the prior as its score.
    """
    half = [sample[0::2], sample[1::2]]
    good, bad = (dictionary([text for text, label in half[0] if label == kind]) for kind in (1, 0))
    if half[1]:
        sizes = Sizes(good, bad)
        labels = np.array([label for _, label in half[1]], float)
        weights = regression(np.array([sizes(text) for text, _ in half[1]]), labels)
        share = (labels.sum() + 1) / (len(labels) + 2)
    else:
        weights, share = np.zeros(4), 0.5
    prior = min(max(prior, 0.001), 0.999)
    weights[0] += np.log(prior / (1 - prior)) - np.log(share / (1 - share))

    def judge():
        sizes = Sizes(good, bad)
        return lambda text: (float(logistic(weights, sizes(text))),)

    return per_text(docs, keep, "score double", judge)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learnt without a fifth of the documents."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out(5, 0))
    prior = labels.agg(F.avg("quality")).first()[0]
    sample = labelled_sample(docs, labels, "quality", SAMPLE_DOCS)
    found = scored(docs, ["doc_id"], sample, 0.5 if prior is None else prior)
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
