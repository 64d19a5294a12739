"""Phrases, spelling variants and languages, against brute force and held-out texts."""

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from verscope.llm import language, phrases, spelling


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def plain_collocations(rows, least, longest, top):
    """What `collocations` returns, from plain counts of all runs of words."""
    counts, totals = defaultdict(Counter), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[language] += len(words)
            for k in range(1, longest + 1):
                counts[language].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for language, f in counts.items():
        inner = Counter()
        for phrase, a in f.items():
            if a >= least:
                for k in range(2, len(phrase)):
                    for i in range(len(phrase) - k + 1):
                        inner[phrase[i : i + k]] = max(inner[phrase[i : i + k]], a)
        found = []
        for phrase, a in f.items():
            if a >= least and len(phrase) > 1 and inner[phrase] < a:
                cuts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((1000 * a * totals[language] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            result.append((language, rank, phrase.decode(), -a, l, r, totals[language], -score))
    return sorted(result)


def test_phrases(spark):
    rng = random.Random(7)
    words = ["Big", "red", "é-b", "\x0bx", "dog7", "of", "the", " ", "\x00"]
    some = lambda n: "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", " ", ", ", "\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "fr", None, "und"]), some(rng.randrange(80))) for _ in range(120)]
    rows += [("en", None), (None, ""), ("de", "one"), ("en", "new york city " * 50), ("en", "." * 500)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n long")
    got = phrases.collocations(docs, least=6, top=40).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 6, 5, 40)
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [10**6, 40])
def test_blocks_and_colliding_fingerprints(monkeypatch, size):
    monkeypatch.setattr(phrases, "BLOCK", size)
    monkeypatch.setattr(phrases, "scrambled", lambda values: values % 7)
    rng = random.Random(1)
    docs = [" ".join(rng.choice(["ab", "c", "de", "f.", "g\nh"]) for _ in range(60)) for _ in range(5)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 5, "text": docs})
    got = Counter()
    for _, block in phrases.blocks(iter([batch])):
        got += phrases.phrases_of(block, 3, lambda prints: prints < 100)
    want = Counter()
    for piece in re.split(r"[.\n]", "\n".join(docs)):
        words = piece.encode().split()
        want.update((b" ".join(words[i : i + k]), k) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    assert got == want


def test_a_task_writes_each_phrase_once(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 40)
    texts = ["one two three. two three", "two three", "one two"] * 20
    batches = [pa.RecordBatch.from_pydict({"lang": ["en", "fr", "en"] * 20, "text": texts}) for _ in range(3)]
    every = lambda prints: np.ones(len(prints), bool)
    count = lambda: [tuple(row.values()) for part in phrases.task_counts(iter(batches), 3, every) for row in part.to_pylist()]
    rows = count()
    en = {b"": 420, b"one": 120, b"two": 180, b"three": 120, b"one two": 120, b"two three": 120, b"one two three": 60}
    fr = {b"": 120, b"two": 60, b"three": 60, b"two three": 60}
    want = {(lang, phrase, len(phrase.split())): n for lang, of in (("en", en), ("fr", fr)) for phrase, n in of.items()}
    assert len(rows) == len(want) and {row[:3]: row[3] for row in rows} == want

    monkeypatch.setattr(phrases, "HELD", 5)  # a task that may hold few phrases writes some again, and loses none
    parts, total = count(), Counter()
    for *key, n in parts:
        total[tuple(key)] += n
    assert len(parts) > len(want) and total == want


def test_memory_of_hashing_is_bounded():
    """Twelve million bytes of made-up text: hashing holds a part of them at a time."""
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 12, "text": ["some words of a text.\n" * 45_000] * 12})
    tracemalloc.start()
    for _, block in phrases.blocks(iter([batch])):
        block.runs(3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120 << 20


def test_phrases_of_all_documents(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, phrases.language_phrases(spark, folder).collect())) == plain_collocations(rows, 100, 5, 2000)


def plain_variants(counts, times):
    """What `spelling_variants` returns for counted words, by taking each letter out of each word."""
    masked = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            masked[word[:i] + word[i + 1 :]].add(word)
    near = defaultdict(set)
    for short, found in masked.items():
        for a in found | ({short} & set(counts)):
            for b in found | ({short} & set(counts)):
                replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
                shorter, longer = sorted((a, b), key=len)
                cut = len(a) != len(b) and any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
                if replaced or cut:
                    near[a].add(b)
    form = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= times * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, len(near[word]), form[word] and counts[form[word]]))
    return sorted(rows, key=lambda row: row[0])


@pytest.mark.parametrize("letters", ["abc", "aé", "abcdefghijkl"])
def test_spelling_variants(spark, letters):
    rng = random.Random(2)
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(3, 9))) for _ in range(300)}
    texts = [" ".join(word for word in words for _ in range(int(rng.paretovariate(0.6)) % 500)) for _ in range(4)]
    texts += [None, "", "Aaaa-ABAB9abab", texts[0]]
    docs = spark.createDataFrame([(text, "x") for text in texts], "text string, word string")
    counts = Counter(run for text in texts for run in re.findall("[a-zÀ-ÿ]+", lower(text)))
    counts = {word: n for word, n in counts.items() if len(word) >= 4 and n >= 2}
    got = spelling.spelling_variants(docs, shortest=4, least=2, times=2)
    assert sorted(map(tuple, got.collect())) == plain_variants(counts, 2)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_spelling_variants_of_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    counts = Counter(run for row in docs.select("text").collect() for run in re.findall("[a-zÀ-ÿ]+", lower(row.text)))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    assert sorted(map(tuple, spelling.spelling_variants(docs).collect())) == plain_variants(counts, 5)


def plain_bits(counts, word):
    """The code length of a word and the space behind it, by walking through contexts one at a time."""
    follows = defaultdict(Counter)
    for other, n in counts.items():
        line = b" " + other + b" "
        for i in range(1, len(line)):
            for k in range(min(i, language.ORDER) + 1):
                follows[line[i - k : i]][line[i]] += n
    line, bits = b" " + word + b" ", 0.0
    for i in range(1, len(line)):
        ruled_out = set()
        for k in range(min(i, language.ORDER), -1, -1):
            seen = {byte: n for byte, n in follows.get(line[i - k : i], {}).items() if byte not in ruled_out}
            total = sum(seen.values()) + len(seen)
            if line[i] in seen:
                bits += math.log2(total / seen[line[i]])
                break
            bits += math.log2(total / len(seen)) if seen else 0
            ruled_out |= set(seen)
        else:
            bits += math.log2(256 - len(ruled_out))
    return bits


def test_code_lengths():
    rng = random.Random(4)
    some = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randrange(1, 9))).encode()
    counts = Counter(some("abcé") for _ in range(60))
    tree = language.Contexts(counts)
    words = [some("abcdéß") for _ in range(200)]
    runs, of_word = language.contexts(words)
    found = np.bincount(of_word, tree.bits(runs))
    assert np.allclose(found, [plain_bits(counts, word) for word in words])


def test_languages_of_odd_texts(spark):
    trees = language.trained([("fr", "le chat est sur la table"), ("en", "the cat is on the table"), ("xx", "123")])
    rows = [(1, None), (2, ""), (3, "12 ½ €!"), (4, "THE CAT"), (5, "la table est"), (6, "中"), (7, "the cat is on " * 20_000), (8, "THE CAT")]
    docs = spark.createDataFrame([(*row, 0.5) for row in rows], "doc_id long, text string, score_before double")
    got = {r.doc_id: r for r in language.predicted(docs, ["doc_id", "score_before"], trees).collect()}
    assert [got[i].lang_pred for i in range(1, 9)] == ["und", "und", "und", "en", "fr", got[6].lang_pred, "en", "en"]
    assert got[6].lang_pred in trees and all(0 <= r.score <= 1 for r in got.values()) and got[4].score == got[8].score > 0.5
    assert {r.lang_pred for r in language.predicted(docs, ["doc_id"], {}).collect()} == {"und"}


def test_held_out_languages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", F.length("text").alias("size"))
    rows = language.document_languages(spark, folder).join(truth, "doc_id").collect()
    assert len(rows) == truth.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    long = [r for r in rows if r.held_out and (r["size"] or 0) > 100]
    assert sum(r.lang_pred == r.lang for r in long) >= 0.97 * len(long) > 0
