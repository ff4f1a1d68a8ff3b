"""Benchmark overlap, token links and whitening against brute-force versions on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from peerscreen.llm.bpe import byte_letters
from peerscreen.llm.benchmark_overlap import benchmark_overlap
from peerscreen.llm.token_links import ByteLevelTokenizer, PieceTokenizer, common_ends, link_texts, link_tokens, linked_pairs
from peerscreen.llm.whitening import Spectrum, secular_roots, whiten

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(ASCII_LOWER))


@pytest.fixture(scope="module")
def leaky():
    """Random words, items among them, with repeats, nulls, short items and one very long text."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcé7", k=rng.randint(1, 3))) for _ in range(40)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 4, 5, 7, 10, 11, 25])))) for i in range(30)]
    items += [(None, "no name but ten words or more of text in here"), (98, None), (99, " .;! "), (3, "a second text of item three"), (100, "ha " * 14)]
    texts = []
    for i in range(120):
        parts = rng.choices(vocabulary, k=rng.choice([0, 3, 30, 90]))
        if i % 3 == 0:
            item = words_of(rng.choice(items)[1])
            parts[1:1] = item[rng.randrange(2) :]
        texts.append(", ".join(parts).upper() if i % 2 else " ".join(parts))
    texts += [None, "", "ha " * 40, texts[0], texts[0], items[20][1], " ".join(rng.choices(vocabulary, k=30_000)), items[30][1]]
    return texts, items


def expected_overlap(texts, items, length):
    held: dict[tuple, set] = {}
    for item_id, text in items:
        item = words_of(text)
        for at in range(max(1, len(item) - length + 1) if item else 0):
            held.setdefault(tuple(item[at : at + length]), set()).add(item_id)
    for text in texts:
        words = words_of(text)
        hit, found = [0] * len(words), set()
        for size in {len(w) for w in held}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in held:
                    found |= held[tuple(words[at : at + size])]
                    hit[at : at + size] = [1] * size
        yield len(words), sum(hit), sorted(str(i) for i in found if i is not None)


def test_benchmark_overlap(spark, leaky):
    texts, items = leaky
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, n_words int").repartition(5)
    found = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"), length=10)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == dict(enumerate(expected_overlap(texts, items, 10)))


def test_benchmark_overlap_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (None, "one two"), (1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert sorted((r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, items.limit(0)).collect()) == [(0, 0, []), (2, 0, []), (2, 0, [])]
    assert benchmark_overlap(docs.limit(0), items).count() == 0
    assert sorted(r.n_hit for r in benchmark_overlap(docs, items).collect()) == [0, 1, 1]


@pytest.fixture(scope="module")
def pair():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        first = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        second = file.read()
    return first, second


# Made up for the test: odd characters, special tokens as text, nulls, and text that one side can't spell.
AWKWARD = [
    "Hello world, hello  wörld!", None, "", " ", "\n\n \t x", "<|endoftext|> and <s> </s>", "<0x41> A", "a▁b", "naïve 東京 🙂🙂 Ωμέγα",
    "x" * 3000, "Hello world, hello  wörld!", "12345678901234567890", "\x00\x01", "ha " * 50,
]


def test_token_links(spark, pair):
    rng = random.Random(3)
    texts = AWKWARD + ["".join(rng.choices("ab é\n東.", k=rng.randint(1, 400))) for _ in range(40)] + [" ".join(rng.choices(["the", "cat", "Übung"], k=40_000))]
    byte_level, pieces = tokenizers.Tokenizer.from_str(pair[0]), sentencepiece.SentencePieceProcessor(model_proto=pair[1])
    byte_level.encode_special_tokens = True
    letters = {c: b for b, c in enumerate(byte_letters())}

    def spelled(text):
        a, b = byte_level.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)
        yield a, [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
        yield b, [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]

    linked, corpus = {}, Counter()
    for number, text in enumerate(texts):
        (a, bytes_a), (b, bytes_b) = spelled(text or "")
        if text and b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            ends = [np.cumsum([len(t) for t in side]).tolist() for side in (bytes_a, bytes_b)]
            groups, at = [], [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                cut = [ends[0].index(end, at[0]) + 1, ends[1].index(end, at[1]) + 1]
                groups.append((a[at[0] : cut[0]], b[at[1] : cut[1]]))
                at = cut
            linked[number] = len(a), len(b), groups
            corpus.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    highest: dict[int, int] = {}
    for (x, _), n in corpus.items():
        highest[x] = max(highest.get(x, 0), n)

    def expected(number):
        if number not in linked:
            return 0, 0, 0, 0, 0, 0, ""
        n_a, n_b, groups = linked[number]
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        best = sum(corpus[link] == highest[link[0]] for link in links)
        return n_a, n_b, len(groups), len(links), best, sum(corpus[link] for link in links), hashlib.sha256(written.encode()).hexdigest()

    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(4)
    tools = ByteLevelTokenizer(pair[0]), PieceTokenizer(pair[1])
    got = {r.doc_id: tuple(r)[1:] for r in link_tokens(docs, *tools).collect()}
    assert got == {i: expected(i) for i in range(len(texts))}
    assert 0 < len(linked) < len(texts)
    assert link_tokens(docs.limit(0), *tools).count() == 0


def test_each_different_word_is_encoded_once(pair):
    encoded = []

    class Counting(PieceTokenizer):
        def encoder(self):
            encode = super().encoder()
            return lambda words: encoded.extend(words) or encode(words)

    texts = pa.array([b"the cat  sat", b"the cat", b"the dog", b""] * 50)
    batch = pa.record_batch([pa.array(range(200)), texts], names=["doc_id", "text"])
    (block,) = link_texts(ByteLevelTokenizer(pair[0]), Counting(pair[1]))([batch])
    assert sorted(encoded) == ["cat", "cat  sat", "dog", "the"]
    assert len(block["texts"][0]) == 200


def test_links_of_a_long_group_are_counted_by_distinct_ids():
    a, b = np.arange(100) % 3, np.arange(90) % 2 + 7
    cuts = common_ends(np.append(np.arange(99) * 2 + 1, 500), np.append(np.arange(89) * 2 + 2, 500))
    codes, times = linked_pairs(a, b, *cuts)
    assert len(codes) == 6
    assert Counter(dict(zip(codes.tolist(), times.tolist(), strict=True))) == Counter(int(x) << 32 | int(y) for x in a for y in b)


def test_secular_roots_are_eigenvalues():
    poles, step = np.array([0.0, 1.0, 1.0 + 1e-9, 5.0]), np.array([0.5, 1e-3, 2.0, 1.0])
    roots, apart = secular_roots(poles, step**2)
    assert np.allclose(roots, np.linalg.eigvalsh(np.diag(poles) + np.outer(step, step)), atol=1e-12)
    assert np.allclose(apart, poles[:, None] - roots, atol=1e-9)


def test_merged_spectra_equal_the_whole_scatter():
    x = np.random.default_rng(5).integers(-30, 30, (400, 12)) + 1_000_000
    x[:, 4] = x[:, 5]
    x[200:] = x[0]
    whole = Spectrum.empty(12)
    for part in (x[:3], x[3:150], x[150:]):
        spectrum = Spectrum.empty(12)
        spectrum.add(part)
        whole.merge(spectrum)
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    assert np.abs((whole.basis * whole.values) @ whole.basis.T - scatter).max() < 1e-10 * scatter.max()
    assert np.allclose(whole.basis.T @ whole.basis, np.eye(12), atol=1e-12)


@pytest.mark.parametrize("n, size, kept", [(300, 9, 5), (300, 3, 5), (4, 9, 5)])
def test_whitening(spark, n, size, kept):
    x = np.random.default_rng(n + size).normal(0, np.arange(1, size + 1) * 20, (n, size)).astype(np.int64) + 1_000_000
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(900, None, 0), (901, [], 0), (902, [1] * (size + 1), 0), (903, [None] * size, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, x array<long>, n int").repartition(7)
    got = sorted(whiten(vectors, "vec_id", components=kept).collect())
    centred = x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1][:kept], basis[:, ::-1][:, :kept]
    varied = min(kept, size, n - 1)
    expected = centred @ basis[:, :varied] / np.sqrt(values[:varied])
    found = np.array([r.whitened[:varied] for r in got])
    assert [r.vec_id for r in got] == list(range(n))
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert all(v is None for r in got for v in r.whitened[varied:])
    assert [int(r.deviation) for r in got] == [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    assert np.allclose(got[0].explained, values[: min(kept, size)] / np.var(x, axis=0).sum(), atol=1e-12)
    assert got[0].identity_error < 1e-9


def test_whitening_of_equal_and_missing_vectors(spark):
    same = spark.range(5).select(F.col("id").alias("vec_id"), F.expr("array(7L, 8L)").alias("x"))
    rows = whiten(same, "vec_id").collect()
    assert len(rows) == 5 and all(r.whitened == [None, None] and r.explained == [None, None] and r.deviation == 0 for r in rows)
    assert whiten(same.limit(0), "vec_id").count() == 0


def test_counts_are_told_block_after_block(spark, pair):
    docs = spark.createDataFrame([(1, "some text"), (2, "other text")], "doc_id long, text string")
    found = link_tokens(docs, ByteLevelTokenizer(pair[0]), PieceTokenizer(pair[1]))
    # Lists that are collected for many blocks at once outgrow a task's memory on a large corpus.
    assert "collect_list" not in found._jdf.queryExecution().toString()
    assert found.count() == 2
