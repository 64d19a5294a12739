"""Tags toxic words with a linear-chain conditional random field and scores documents by them.

Only documents are labelled, so token labels are derived first: a word, or the beginning of words,
is toxic if it stands in many different places of toxic documents and hardly in others. The field
then learns weights of words, their beginnings and endings, and of what follows what. One
chain runs through a whole text. Its forward-backward marginals give each word's probability, and the
words above one half are the offending spans. The document's score weighs the highest marginal and
the number of toxic words against the text's length, as learnt from documents new to the field.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from re import compile as pattern

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verscope.llm.shared import Remembered, held_out, labelled_sample, per_batch, table

#: Labelled documents of each kind that are read for training, about.
SAMPLE_DOCS = 500
#: Steps of the chain that are multiplied out in a row before the rows are joined.
ROW = 32
#: A toxic word stands in so many different places of toxic texts at least, also by their number,
#: and is so many times as frequent there as in others.
LEAST_PLACES = 3
SHARE_OF_TEXTS = 0.03
ODDS = 20
#: Signs that the sample holds less often get no weight.
FREQUENT = 5
ROUNDS = 40
RATE = 1.5
DECAY = 0.05
#: Texts are tagged together up to about so many bytes.
TOGETHER = 1_000_000
REMEMBERED = 200_000
TOXIC = 0.7

#: Lower-cases A-Z and blanks all other ASCII characters but digits.
FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
WORD = pattern(rb"[^ ]+")


def signs(word: bytes) -> tuple[bytes, ...]:
    """What the field knows of a word: itself, its beginnings and its ending."""
    return b"=" + word, b"<" + word[:4], b"<" + word[:5], b"<" + word[:6], b">" + word[-4:]


def toxic_signs(sample: list[tuple[list[bytes], int]]) -> set[bytes]:
    """Words and beginnings that mark toxicity.

    Copies of a document repeat its words in the same places, so a word's places are told apart by
    the word before them.
    """
    places = defaultdict(set), defaultdict(set)
    totals = [1, 1]
    for words, label in sample:
        totals[label] += len(words)
        for before, word in zip([b"", *words], words):
            for sign in signs(word)[:4]:
                places[label][sign].add(before)
    least = max(LEAST_PLACES, SHARE_OF_TEXTS * sum(label for _, label in sample))
    usual = ODDS * totals[1] / totals[0]
    return {sign for sign, where in places[1].items() if len(where) >= least and len(where) > usual * len(places[0].get(sign, ()))}


def flow(steps: np.ndarray) -> np.ndarray:
    """The odds of the second state after each of the (2, 2, n) steps, from even odds before the first.

    Steps are multiplied out in rows, all rows side by side; the rows' products are then followed in
    the same way, which gives the odds that each row starts with.
    """
    n = steps.shape[-1]
    full, rest = divmod(n, ROW)
    products = np.empty((ROW, 2, 2, full + (rest > 0)))
    products[:, :, :, :full] = steps[:, :, : full * ROW].reshape(2, 2, full, ROW).transpose(3, 0, 1, 2)
    if rest:
        products[:, :, :, -1] = np.eye(2)
        products[:rest, :, :, -1] = steps[:, :, full * ROW :].transpose(2, 0, 1)
    for so_far, step in zip(products, products[1:]):
        both = so_far[:, :1] * step[0] + so_far[:, 1:] * step[1]
        np.divide(both, both[0, 0] + both[1, 1], out=step)
    before = np.ones(products.shape[-1])
    if len(before) > 1:
        before[1:] = flow(products[-1])[:-1]
    (a, b), (c, d) = products.transpose(1, 2, 0, 3)
    return ((b + before * d) / (a + before * c)).T.ravel()[:n]


def odds(emissions: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward odds of `toxic`, and the potentials, for texts in a row; `first` marks their first words."""
    potential = np.exp(np.clip(emissions, -30, 30))
    steps = np.where(first, 1.0, np.exp(moves)[:, :, None]) * np.stack([np.ones_like(potential), potential])
    backward = np.ones_like(potential)
    backward[:-1] = flow(steps.transpose(1, 0, 2)[:, :, ::-1])[::-1][1:]
    return flow(steps), backward, potential


def marginals(emissions: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The probability that each word is toxic, given all words of its text."""
    forward, backward, _ = odds(emissions, first, moves)
    return forward * backward / (1 + forward * backward)


def starts(sizes: list[int]) -> np.ndarray:
    """Marks the first word of each text, for texts of these numbers of words in a row."""
    first = np.zeros(sum(sizes) + 1, bool)
    first[np.cumsum([0, *sizes])] = True
    return first[:-1]


@dataclass
class Field:
    """A trained field: weights of signs, a common one, and of moves between clean and toxic."""

    weights: dict[bytes, float]
    common: float
    moves: np.ndarray

    def emission(self, word: bytes) -> float:
        return self.common + sum(self.weights.get(sign, 0.0) for sign in signs(word))

    def tag(self, texts: Iterable[list[bytes]], emission: Callable[[bytes], float] | None = None) -> list[np.ndarray]:
        """The probability of each word of each text to be toxic."""
        rows = [np.fromiter(map(emission or self.emission, words), float) for words in texts]
        sizes = [len(row) for row in rows]
        return np.split(marginals(np.concatenate([*rows, []]), starts(sizes), self.moves), np.cumsum(sizes))[:-1]


@dataclass
class Tagger:
    """A field, and how much the traits of a text's marginals count for its score."""

    field: Field
    scale: np.ndarray

    def score(self, chances: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-traits(chances) @ self.scale))) if len(chances) else 0.0


def traits(chances: np.ndarray) -> np.ndarray:
    """What a score is made of: the highest marginal, about how many words are toxic, and the length."""
    top = np.clip(chances.max(), 1e-6, 1 - 1e-6)
    return np.array([1.0, np.log(top / (1 - top)), np.log(0.1 + (chances**2).sum()), np.log(len(chances))])


def trained(sample: list[tuple[bytes, int]]) -> Tagger:
    """A tagger from labelled texts. Two fields, each from half of them, tag the other half to learn the scale."""
    texts = [(words, label) for text, label in sample if (words := text.translate(FOLD).split())]
    by_label = sorted(texts, key=lambda text: text[1])
    halves = by_label[::2], by_label[1::2]
    seen = [
        (traits(chances), label) for own, other in (halves, halves[::-1])
        for chances, (_, label) in zip(trained_field(own).tag(words for words, _ in other), other)
    ]
    return Tagger(trained_field(texts), fitted(np.array([x for x, _ in seen]).reshape(-1, 4), np.array([y for _, y in seen])))


def fitted(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x + np.eye(len(weights)), x.T @ (y - p) - weights)
    return weights


def trained_field(texts: list[tuple[list[bytes], int]]) -> Field:
    """A field from the words of labelled texts, by gradient ascent on the likelihood of the derived token labels."""
    toxic = toxic_signs(texts)
    counts = Counter(word for words, _ in texts for word in words)
    vocabulary = {word: i for i, word in enumerate(counts)}
    seen = Counter(sign for word in vocabulary for sign in signs(word))
    for word, n in counts.items():
        seen[b"=" + word] = n
    known = {sign: i for i, sign in enumerate(s for s, n in seen.items() if n >= FREQUENT)}
    none = len(known)
    of_word = np.array([[known.get(sign, none) for sign in signs(word)] for word in vocabulary], int).reshape(-1, 5)
    is_toxic = np.array([any(sign in toxic for sign in signs(word)[:4]) for word in vocabulary], float)

    tokens = np.array([vocabulary[word] for words, _ in texts for word in words], int)
    first = starts([len(words) for words, _ in texts])
    inner = np.flatnonzero(~first)
    labels = is_toxic[tokens]
    labelled_moves = pair_counts(labels[inner - 1], labels[inner], np.ones((2, 2)), 1 - labels[inner - 1], 1 - labels[inner])

    weights, common, moves = np.zeros(none + 1), np.full(1, -3.0), np.zeros((2, 2))
    steps = [np.full_like(x, 1e-6) for x in (weights, common, moves)]
    for _ in range(ROUNDS):
        by_word = common + weights[of_word].sum(axis=1)
        forward, backward, potential = odds(by_word[tokens], first, moves)
        gain = np.bincount(tokens, labels - forward * backward / (1 + forward * backward), len(counts))
        expected = pair_counts(forward[inner - 1], (potential * backward)[inner], np.exp(moves))
        slopes = (
            np.bincount(of_word.ravel(), np.repeat(gain, of_word.shape[1]), none + 1) - DECAY * weights,
            gain.sum() - DECAY * common, labelled_moves - expected - DECAY * moves,
        )
        for value, step, slope in zip((weights, common, moves), steps, slopes):
            step += slope * slope
            value += RATE * slope / np.sqrt(step)
        weights[none] = 0.0
    return Field({sign: float(weights[i]) for sign, i in known.items() if abs(weights[i]) > 0.01}, float(common[0]), moves)


def pair_counts(toxic: np.ndarray, next_toxic: np.ndarray, moves: np.ndarray, clean=1.0, next_clean=1.0) -> np.ndarray:
    """How often each pair of neighbouring tags is expected, from both sides' weights and the moves."""
    both = clean * next_clean + np.zeros_like(toxic)
    pairs = np.array([[both, clean * next_toxic], [toxic * next_clean, toxic * next_toxic]]) * moves[:, :, None]
    return (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


def spans(text: bytes, toxic: np.ndarray) -> list[dict[str, int]]:
    """Code-point ranges of the marked words; neighbours make one range."""
    found: list[dict[str, int]] = []
    last, byte, end = -2, 0, 0
    for at, word in enumerate(WORD.finditer(text.translate(FOLD))):
        if toxic[at]:
            start = end + len(text[byte : word.start()].decode())
            byte = word.end()
            end = start + len(text[word.start() : byte].decode())
            if last == at - 1:
                found[-1]["end"] = end
            else:
                found.append({"start": start, "end": end})
            last = at
    return found


def together(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    """The texts in lists of about TOGETHER bytes; a longer text is in one with what came before it."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield some
            some, size = [], 0
    yield some


def tagged(docs: DataFrame, keep: list[str], tagger: Tagger) -> DataFrame:
    """The columns to keep, `score` (0 to 1) and the offending `spans` of each text.

    A text without words, a null one too, has score 0 and no spans.
    """
    def judge():
        emission = Remembered(tagger.field.emission, REMEMBERED).__getitem__

        def some(texts: list[bytes]) -> Iterator[tuple]:
            for text, chances in zip(texts, tagger.field.tag((text.translate(FOLD).split() for text in texts), emission)):
                toxic = chances > 0.5
                yield tagger.score(chances), spans(text, toxic) if toxic.any() else []

        return lambda texts: chain.from_iterable(map(some, together(texts)))

    return per_batch(docs, keep, "score double, spans array<struct<start:int,end:int>>", judge)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and where, learnt without a third of the documents."""
    docs = table(spark, folder, "documents")
    tagger = trained(labelled_sample(docs, table(spark, folder, "labels").where(~held_out(3, 1)), "toxic", SAMPLE_DOCS))
    found = tagged(docs, ["doc_id"], tagger)
    return found.select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "spans")
