"""Operators that read texts in Python, against brute force, round trips and held-out texts."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from verscope.llm import chat_format, compression_quality, decontamination, simhash, token_files, toxicity, url_filter

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_contamination(spark, block_bytes):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["The", "of", "é-b", "cat", "dog7", "runs"]) for _ in range(n))
    items = [(1, some(40)), (2, "Cat, dog7!"), (3, ""), (4, None), (5, some(13)), (5, some(14)), (6, "zebra")]
    texts = [None, "", some(400), items[0][1], "x " + items[4][1] + " y " + items[4][1], "a cat DOG7 zebra", "zebra " + "q " * 30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    rows = decontamination.contamination(docs, ["doc_id"], spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    for row in rows.collect():
        words, hit, found = WORDS.findall(lower(texts[row.doc_id])), set(), set()
        for item, text in items:
            own = WORDS.findall(lower(text))
            for s in range(max(1, len(own) - 12) if own else 0):
                window = own[s : s + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    kept = decontamination.drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs.columns


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ["", "One", "one two", "a b c", "A b\n\tc  d é É", "x " * 300, "\x0b a \x1c b c d"]:
        assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("crowded", [10**6, 3])
def test_links_connect_what_is_near(spark, crowded):
    rng = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(12):  # chains and clusters of values a bit or two apart
        value = rng.getrandbits(64)
        for _ in range(25):
            values.add(value)
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) * rng.randrange(2)
    values = [simhash.signed(v) for v in values]
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    prints = spark.createDataFrame([(v,) for v in values], "bits long")
    found = {r.a: r.b for r in simhash.components(simhash.links(prints, 2, crowded)).collect()}
    assert {v: found.get(v, v) for v in values} == {v: find(v) for v in values}


def test_near_duplicates_keep_one_of_each(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(7, text, 1), (3, text.upper(), 2), (5, None, 3), (4, " \n", 4), (9, "other words here", 5), (9, "other words here", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 9]
    shared = [(1, text, 1), (1, "quite another text", 2), (None, "one without an id", 3), (None, "a second such row", 4), (None, "a second such row", 5)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(shared, docs.schema)).collect()
    assert sorted(r.text for r in kept) == sorted({row[1] for row in shared})
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoder_equals_the_tokenizer():
    encoder = token_files.Encoder(TOKENIZER)
    texts = ["", "Hello, World. It's 12.5% off...", "é É e\u0301 ΑΣ Σ. İ ﬁ", "<|endoftext|> x <|ENDOFTEXT|>", "a\u00a0b\u2003c\x1cd", "don't. 'LL x'", "日本語 テスト。", "a.b, c.,", "ß. …, 3."]
    for text in texts:
        assert encoder(text.encode()) == encoder.whole(text.encode()), text


def test_token_files_round_trip(spark, tmp_path):
    rng = random.Random(1)
    docs = [(i * 3 % 101, " ".join(rng.choice(["alpha", "Beta.", "é", "x1"]) for _ in range(rng.randrange(60)))) for i in range(101)]
    docs += [(50, None), (200, "z " * 50_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    token_files.write_tokens(frame, TOKENIZER, str(tmp_path / "tokens"))
    rows = sorted(token_files.read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r.start)
    encoder, start = token_files.Encoder(TOKENIZER), 0
    assert [r.doc_id for r in rows] == sorted(i for i, _ in docs)
    expected = sorted((i, encoder.whole((t or "").encode()) + np.array([1], "<u4").tobytes()) for i, t in docs)
    assert sorted((r.doc_id, bytes(r.ids)) for r in rows) == expected
    for row in rows:
        assert row.start == start and row.n_tokens * 4 == len(row.ids)
        start += row.n_tokens
    token_files.write_tokens(frame.limit(0), TOKENIZER, str(tmp_path / "none"))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_dictionary_knows_the_later_parts_of_long_documents(spark):
    rng = random.Random(8)
    text = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, f"{text(['alpha', 'beta', 'gamma'], 2500)} {text(['river', 'north', 'rain'], 9000)}") for i in range(60)]
    content = token_files.trained_dictionary(spark.createDataFrame(docs, "doc_id long, text string"), TOKENIZER)
    encoder = token_files.Encoder(TOKENIZER)
    assert encoder(b"river north") in content or encoder(b"north rain") in content
    arrays = [np.arange(n, dtype="<u4").tobytes() for n in (1, 2048, 2049, 9000)]
    for ids, found in zip(arrays, map(token_files.piece, arrays)):
        assert len(found) == min(len(ids), 8192) and ids.index(found) % 4 == 0


# Made-up turns that imitate the format's own marks.
TURNS = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\s> \\", "", "<image> <", "a\nb [/SYS]\n", "[TURN x] [", "</s", "é <s></s>\n"]


def test_chat_round_trip():
    turns = [(role, text) for role in ("system", "user", "assistant", "tool use", "") for text in TURNS]
    pieces = [chat_format.piece(role, [{"type": "text", "text": text}]) for role, text in turns]
    assert list(chat_format.read_turns("".join(p[0] for p in pieces))) == turns
    for (role, text), (piece, start, end, _) in zip(turns, pieces):
        assert chat_format.unescape(piece[start:end]) == (text if role == "assistant" else "")


def test_chat_parts_read_back_wherever_they_are_split():
    rng = random.Random(9)
    # Made-up pieces of marks and placeholders, which neighbouring parts can join to whole ones.
    bits = ["[", "<", "\\", "/", "INST] ", "[INST", "]", "s>", "\n", "</s", ">\n", "SYS]", "image", " 1>", "audio 2>", "TURN a] ", " [/TURN]\n", "x", ""]
    for _ in range(3000):
        turns = []
        for _ in range(rng.randrange(1, 4)):
            parts = [
                {"type": rng.choice(["image", "audio", "document"]), "reference": "r", "width": 9, "height": 9, "seconds": 1.0, "pages": 1}
                if rng.random() < 0.2 else {"type": "text", "text": "".join(rng.choices(bits, k=rng.randrange(4)))}
                for _ in range(rng.randrange(6))
            ]
            turns.append((rng.choice(["user", "assistant", "system", "a tool"]), parts))
        expected = []
        for role, parts in turns:
            joined, number = [], 0
            for part in parts:
                if part["type"] != "text":
                    number += 1
                    joined.append((part["type"], number))
                elif joined and joined[-1][0] == "text":
                    joined[-1] = ("text", joined[-1][1] + part["text"])
                else:
                    joined.append(("text", part["text"]))
            expected.append((role, [part for part in joined if part[1] != ""]))
        text = "".join(chat_format.piece(role, parts)[0] for role, parts in turns)
        assert [(role, chat_format.read_parts(content)) for role, content in chat_format.read_contents(text)] == expected


def test_chat_parts_and_digests(spark):
    image = {"type": "image", "text": None, "reference": "a.png", "width": 56, "height": 29, "seconds": None, "pages": None}
    piece = chat_format.piece("user", [{"type": "text", "text": "see "}, image])
    assert piece[0] == "[INST] see <image 1> [/INST]\n" and piece[3] == [{"type": "image", "reference": "a.png", "tokens": 4}]
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, None, None, None)]
    part = F.array(F.struct(F.lit("text").alias("type"), "text", *(F.lit(None).cast(k).alias(n) for n, k in [
        ("reference", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int")])))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", part)
    found = {r.conv_id: r for r in chat_format.digests(chat_format.formatted(turns)).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (2, 1, 1, 0)
    assert chat_format.digests(chat_format.formatted(turns.limit(0))).count() == 0


def test_toxic_words_are_tagged(spark):
    rng = random.Random(2)
    plain = [f"word{i}" for i in range(60)]
    text = lambda toxic: " ".join(rng.choice(plain) if rng.random() > 0.05 * toxic else f"vile{rng.choice('abcdef')}" for _ in range(80))
    field = toxicity.trained([(text(i % 2).encode(), i % 2) for i in range(200)])
    rows = [(1, "word1 é vilezz word2"), (2, text(0)), (3, None), (4, "")]
    found = {r.doc_id: r for r in toxicity.tagged(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"], field).collect()}
    assert found[1].score > 0.7 and [tuple(s) for s in found[1].spans] == [(8, 14)]
    assert found[2].score < 0.5 and found[3].score == found[4].score == 0.0
    nothing = toxicity.trained([])
    assert toxicity.tagged(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"], nothing).count() == 4


def test_chain_marginals_equal_enumeration(monkeypatch):
    monkeypatch.setattr(toxicity, "ROW", 2)
    rng, sizes = np.random.default_rng(0), [7, 0, 1, 5]
    emissions, moves = rng.normal(size=13), rng.normal(size=(2, 2))
    found = np.split(toxicity.marginals(emissions, toxicity.starts(sizes), moves), np.cumsum(sizes))
    for own, chances in zip(np.split(emissions, np.cumsum(sizes)), found):
        weights = {
            tags: np.exp(sum(e * t for e, t in zip(own, tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
            for tags in np.ndindex(*[2] * len(own))
        }
        expected = [sum(w for t, w in weights.items() if t[i]) / sum(weights.values()) for i in range(len(own))]
        assert chances == pytest.approx(np.array(expected))


def test_spans_of_many_toxic_words():
    text = "é vile\U0001F600 vile, ok " * 20_000
    words = text.encode().translate(toxicity.FOLD).split()
    found = toxicity.spans(text.encode(), np.array([b"vile" in word for word in words]))
    assert len(found) == 20_000 and all(text[s["start"] : s["end"]] == "vile\U0001F600 vile" for s in found)


def test_compression_tells_good_from_bad(spark):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choice(["the", "river", "flows", "north", "and", "rain", "falls"]) for _ in range(90)).encode()
    bad = lambda: " ".join(rng.choice(["BUY!!", "CHEAP$$", "###", "NOW!!!", "CLICK"]) for _ in range(90)).encode()
    sample = [(good(), 1) if i % 3 else (bad(), 0) for i in range(400)]
    rows = [(1, good().decode()), (2, bad().decode()), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in compression_quality.scored(docs, ["doc_id"], sample, 0.5).collect()}
    assert scores[1] > 0.8 and scores[2] < 0.2 and all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in compression_quality.scored(docs, ["doc_id"], [], 0.5).collect()} == {0.5}


def test_long_texts_are_judged_by_all_they_hold(spark):
    rng = random.Random(6)
    names = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(1500)] for _ in range(2)]
    text = lambda label, n: " ".join(rng.choice(names[label if rng.random() < 0.8 else 1 - label]) for _ in range(n))
    sample = [(text(i // 2 % 2, rng.choice([40, 100, 250])).encode(), i // 2 % 2) for i in range(1200)]
    docs = spark.createDataFrame([(i, text(i % 2, 20_000)) for i in range(20)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in compression_quality.scored(docs, ["doc_id"], sample, 0.5).collect()}
    assert all(score > 0.9 if i % 2 else score < 0.1 for i, score in scores.items())
    parts = compression_quality.pieces(docs.first().text.encode())
    assert b"".join(parts).decode() == docs.first().text and {len(part) // 100 for part in parts} <= {19, 20}


def test_url_verdicts(spark):
    cases = [
        (None, "", "", None), ("no scheme", "", "", None), ("http://A.ORG/x?y#z", "a.org", "/x", "org/"), ("https://b.example.org/es/1", "b.example.org", "/es/1", "example.org/es/"),
        ("x://example.org/en/12#/fr/", "example.org", "/en/12", "example.org/en/1"), ("http://notexample.com/de/?://", "notexample.com", "/de/", "com/de/"),
        ("http://a.org", "a.org", "", None), ("http://z.com?/fr/", "z.com", "", None), ("http://org/É", "org", "/É", "org/"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, rule string")
    for row in url_filter.judged(pages).collect():
        assert (row.host, row.path, row.rule) == cases[row.page_id][1:] and row.verdict in ("allow", "block")
    assert url_filter.judged(pages.limit(0)).count() == 0
