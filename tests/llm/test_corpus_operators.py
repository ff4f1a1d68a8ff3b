"""Corpus operators against brute-force versions on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerscreen.llm import bpe, exact_dedup, jobs, pseudonyms, quality_rules
from peerscreen.llm.near_dedup import min_max_signature, near_duplicates
from peerscreen.llm.quality_model import classify_quality
from peerscreen.llm.repeats import covered_spans, previous_smaller, repeated_passages
from peerscreen.llm.source_mix import mix_sources
from peerscreen.llm.text import ASCII_LOWER
from peerscreen.llm.url_rules import judge_urls
from peerscreen.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, score string"


def made_up_texts() -> list[str | None]:
    """Random words with exact copies, near copies, repeats, nulls, empty and long texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.choice([1, 3, 40, 120]))) for _ in range(60)]
    for base in texts[:20]:
        copy = base.split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts += [base, base.replace(" ", "\t\n"), " ".join(copy)]
    texts += [None, None, "", " ", "ha " * 300, " ".join(rng.choices(words, k=20_000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", f"s{i % 3 if i % 2 else 0}", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_exact_duplicates(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[re.sub(rb"[\x20\x09-\x0d]+", b" ", (text or "").encode())].append(i)
    expected = {i: (min(g), len(g), hashlib.sha256(t).digest()) for t, g in groups.items() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, bytes(r.digest)) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == expected


def test_golomb_codes_round_trip():
    values = np.unique(np.random.default_rng(1).integers(0, 2**58, 1000, dtype=np.uint64))
    codes = exact_dedup.golomb_encode(values, 47)
    assert (exact_dedup.golomb_decode(codes, len(values), 47) == values).all()
    assert len(codes) < 8 * len(values)


def test_near_duplicates(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().translate(ASCII_LOWER).split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), find(i)) for i, s in sets.items()}


def test_min_max_signatures_estimate_similarity():
    values = np.random.default_rng(2).integers(0, 2**63, 3000, dtype=np.uint64)
    agree = (min_max_signature(values[:2000]) == min_max_signature(values[500:2500])).mean()
    assert abs(agree - 0.6) < 0.15


@pytest.mark.parametrize(("keep", "limit"), [("none", 8000), ("first", 8000), ("none", 1)])
def test_repeated_passages(docs, texts, keep, limit):
    places = defaultdict(list)
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        for start in range(len(data) - 49):
            places[data[start : start + 50]].append((i, start))
    starts = defaultdict(list)
    for found in places.values():
        for i, start in found if keep == "none" and len(found) > 1 else found[1:]:
            starts[i].append((start, start))
    expected = {i: [list(s) for s in covered_spans(v, 50)] for i, v in starts.items()}
    got = {r.doc_id: [list(s) for s in r.spans] for r in repeated_passages(docs, 50, keep, limit).collect()}
    assert got == expected


def test_previous_smaller_values():
    rng = np.random.default_rng(5)
    for values in (*(rng.permutation(n) for n in (0, 1, 2, 50, 300)), np.arange(40), np.arange(40)[::-1]):
        nearest = [max((j for j in range(i) if values[j] < values[i]), default=-1) for i in range(len(values))]
        assert previous_smaller(values).tolist() == nearest


def test_different_texts_with_one_id_are_cut_apart(spark, tmp_path):
    # Made-up texts: two that share an id, one of them with a passage that a third repeats.
    rng = random.Random(6)
    passage, *others = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(5))
    texts = [(1, others[0] + passage), (1, others[1] + others[2]), (2, passage + others[3]), (None, passage), (3, None)]
    rows = spark.createDataFrame([(i, t, "web") for i, t in texts], "doc_id long, text string, source string")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in jobs.repeated_text_removal(spark, str(tmp_path)).collect())
    assert got == Counter([(1, 600, 300, 1), (1, 600, 0, 0), (2, 600, 300, 1), (None, 300, 300, 1), (3, 0, 0, 0)])


def test_encoding_matches_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), bpe.load_tokenizer(path)
    library.no_truncation()
    library.no_padding()
    extra = ["ΟΔΥΣΣΕΥΣ İx", "a\x1cb\x85c", "x<|endoftext|>y", "don't WE'LL", "日本１２", "th" * 3000, "a" * 4000]
    for text in [*extra, *(t or "" for t in texts.values())]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        state = own.decoder()
        assert "".join(state.feed([i]) for i in ids) + state.finish() == library.decode(ids, skip_special_tokens=False)
    rows = bpe.decode_ids(bpe.encode_texts(docs, own), own).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: own.encode(t or "").tolist() for i, t in texts.items()}


def test_encoding_and_decoding_share_a_python_worker(spark, docs, small):
    encoded = jobs.encode_documents(spark, docs, small)
    assert encoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    own = bpe.load_tokenizer(jobs.tokenizer_path())
    apart = bpe.decode_ids(bpe.encode_texts(docs, own), own)
    assert {r.doc_id: (r.ids, r.text) for r in encoded.collect()} == {r.doc_id: (r.ids, r.text) for r in apart.collect()}


def test_pseudonyms_keep_format_and_reverse(spark):
    # Invented personal data.
    text = "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; born 1980-02-29, call +1 (415) 555-2671 or a.b7@example.com at 10.0.0.1"
    df = spark.createDataFrame([(1, text), (2, text), (3, "no data"), (4, None)], "doc_id long, text string")
    key = b"0123456789abcdef"
    new = {r.doc_id: r.text for r in pseudonyms.pseudonymize(df, key).collect()}
    assert new[1] == new[2] != text and new[3] == "no data" and new[4] == ""
    assert "4111 1111 1111 1112" in new[1] and "4111 1111 1111 1111" not in new[1]
    assert re.sub(r"\d", "9", new[1])[:24] == re.sub(r"\d", "9", text)[:24]
    back = spark.createDataFrame([(1, new[1])], "doc_id long, text string")
    assert pseudonyms.pseudonymize(back, key, reverse=True).first().text == text
    network = pseudonyms.Feistel(key, "test", 1000)
    assert sorted(map(network.permute, range(1000))) == list(range(1000))


def test_upper_case_hexadecimal_secrets():
    # Invented keys.
    key = b"0123456789abcdef"
    for secret in ("9F86D081884C7D65", "9f86d081884c7d65"):
        new, found = pseudonyms.Pseudonyms(key).replace(f'token = "{secret}"')
        assert [k for *_, k in found] == ["secret"] and secret not in new
        assert re.fullmatch("[0-9A-F]{16}" if secret.isupper() else "[0-9a-f]{16}", new[9:-1])
        assert pseudonyms.Pseudonyms(key, reverse=True).replace(new)[0] == f'token = "{secret}"'


def test_cards_beside_other_numbers():
    # A well-known trial card number with made-up numbers around it.
    key, card = b"0123456789abcdef", "4111111111111111"
    alone = pseudonyms.Pseudonyms(key).replace(card)[0]
    for text in (f"{card} 12/27", f"12 {card}", f"{card} 123", f"12 {card} 7", "12345678 12345 4111 1111 1111 1111"):
        new = pseudonyms.Pseudonyms(key).replace(text)[0]
        assert new.replace(" ", "") == text.replace(" ", "").replace(card, alone) != text.replace(" ", "")
        assert pseudonyms.Pseudonyms(key, reverse=True).replace(new)[0] == text


def test_binomial_tail_is_exact():
    assert quality_rules.binomial_tail(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality_rules.binomial_tail(10, 10, 0.1) == pytest.approx(1)


def test_safe_cutoffs_reject_bad_texts_only(spark):
    good = [(i, f"plain words number {i} " * 2 + "that never repeat at all here", "en", 1) for i in range(4000)]
    bad = [(10_000 + i, "$$$ word### " * 12, "en", 0) for i in range(50)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, lang string, quality int")
    judged = quality_rules.judge_quality(rows.drop("quality"), rows.select("doc_id", "quality"))
    rejected = {r.doc_id for r in judged.filter(F.size("broken") > 0).collect()}
    assert rejected == {i for i, *_ in bad}


def test_small_strata_get_cutoffs(spark):
    # Made-up texts: 220 good ones suffice in each of four languages, 200 would not.
    sizes = {"en": 220, "de": 220, "fr": 220, "es": 200}
    good = [(f"{lang}{i}", f"some plain words about number {i}", lang, 1) for lang, n in sizes.items() for i in range(n)]
    bad = [(f"bad {lang}", "$$$ word### " * 12, lang, 0) for lang in sizes]
    rows = spark.createDataFrame(good + bad, "doc_id string, text string, lang string, quality int")
    judged = quality_rules.judge_quality(rows.drop("quality"), rows.select("doc_id", "quality"))
    assert {r.doc_id for r in judged.filter(F.size("broken") > 0).collect()} == {"bad en", "bad de", "bad fr"}


def test_quality_scores_on_held_out_rows(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(30)]
        rows.append((i, " ".join(w + "###" for w in words) if i % 3 == 0 else " ".join(words), int(i % 3 != 0)))
    labelled = spark.createDataFrame([*rows, (601, None, None)], "doc_id long, text string, quality int")
    scored = classify_quality(labelled.drop("quality"), labelled.select("doc_id", "quality"))
    found = scored.join(labelled, "doc_id").filter("held_out and quality is not null").collect()
    assert len(found) > 50 and all((r.score >= 0.3) == (r.quality == 1) for r in found)
    assert scored.count() == 601


def test_stages_keep_one_row_of_repeated_and_missing_ids(spark):
    # Made-up rows: one id four times, two texts without an id, one of them twice.
    texts = [(7, "one text of six plain words")] * 4 + [(None, "another one without any id here")] * 2 + [(None, "a third text that stands alone")]
    rows = spark.createDataFrame([(i, t, "en", "web") for i, t in texts], "doc_id long, text string, lang string, source string")
    once = sorted(set(texts), key=str)
    for stage in (jobs.drop_exact_copies, jobs.drop_near_copies):
        assert sorted(((r.doc_id, r.text) for r in stage(spark, rows, "").collect()), key=str) == once
    mixed = jobs.mix_document_sources(spark, rows, "")
    assert sorted(((r.doc_id, r.text) for r in mixed.collect()), key=str) == sorted(texts, key=str)


def test_pipeline_keeps_order_and_columns(spark):
    # Made-up documents with columns named as the stages' own, read back from files between the stages.
    texts = [f"{w} " * 3 + f"number {i} of many plain texts" for i, w in enumerate(["red", "green", "blue"] * 20)]
    rows = spark.createDataFrame([(i, t, "en", "big" if i % 6 else "small", "mine", 5.0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, row_key string, mix_position double")
    for docs in (rows, rows.limit(0)):
        for stage in (jobs.drop_exact_copies, jobs.drop_near_copies, jobs.mix_document_sources):
            docs = materialize(stage(spark, docs, ""), "stage")
            assert docs.columns == rows.columns and docs.filter("row_key <> 'mine'").isEmpty()
        encoded = jobs.encode_documents(spark, docs, "").collect()
        assert sorted((r.mix_position, r.doc_id) for r in encoded) == sorted((r.mix_position, r.doc_id) for r in docs.collect())
        assert all(0 <= r.mix_position <= 1 for r in encoded)


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/x", "block")]
    urls = {
        "http://a.example.NET/en/1?q": ("example.net/en/", "allow"),
        "http://net/": ("net/", "block"),
        "http://notnet/": (None, "allow"),
        "http://x.net": (None, "allow"),
        "http://b.org/fr/xyz/": ("org/fr/x", "block"),
        "no url": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: (r.rule, r.verdict) for r in judged.collect()} == dict(enumerate(urls.values()))


def test_source_mix_meets_its_limit(docs, texts):
    rows = mix_sources(docs, max_passes=1.5).collect()
    assert {r.doc_id for r in rows} == set(texts)
    weights = {r.source: r.weight for r in rows}
    words = defaultdict(int)
    for r in rows:
        words[r.source] += r.n_words
    assert sum(weights.values()) == pytest.approx(1)
    assert max(r.pass_no for r in rows) == 2
    longest = max(r.n_words for r in rows)
    for source, weight in weights.items():
        assert abs(words[source] - weight * sum(words.values())) <= 2 * longest


def test_mix_of_a_given_entropy(spark):
    # Made-up sources of 8, 4 and 2 documents of equal length; their natural entropy is 0.96 nats.
    rows = [(i, "four words of text", s) for i, s in enumerate("aaaaaaaabbbbcc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for target in (1.05, 0.96, 0.5):
        weights = [r.weight for r in mix_sources(docs, target_entropy=target).select("source", "weight").distinct().collect()]
        assert abs(-sum(w * np.log(w) for w in weights) - target) < 0.01 or target == 0.5
    with pytest.raises(ValueError, match="entropy"):
        mix_sources(docs.filter("source = 'b'").unionByName(docs.filter("source = 'b'").withColumn("source", F.lit("z"))), target_entropy=0.1)


def test_pseudonyms_need_a_secret_key(monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    with pytest.raises(ValueError, match="PSEUDONYM_KEY"):
        jobs.pseudonym_key()


def test_texts_that_are_dropped_anyway_spare_no_rule(spark):
    # Made-up texts: 300 good ones without capitals, and 30 good but very short ones in capitals.
    texts = [" ".join(f"w{k}" for k in range(i, i + 20)) for i in range(300)] + ["SHORT"] * 30
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(999, " ".join(f"LOUD{k}" for k in range(20)), "en")], "doc_id long, text string, lang string")
    labels = spark.range(330).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    with_short = {r.doc_id: r.broken for r in quality_rules.judge_quality(docs, labels).collect()}
    without = {r.doc_id: r.broken for r in quality_rules.judge_quality(docs, labels, already_rejected=F.col("n_words") < 10).collect()}
    assert "capitals" not in with_short[999] and "capitals" in without[999]
