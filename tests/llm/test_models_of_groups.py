"""Properties of the near-duplicate search and the suffix tree on made-up texts with crowded groups."""

from __future__ import annotations

import random

import numpy as np

from peerscreen.llm import near_dedup


def family(size: int, seed: int) -> list[str]:
    """Copies of one text with up to eight words changed, so that pairs lie around the threshold."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    base = rng.choices(words, k=200)
    texts = []
    for _ in range(size):
        copy = list(base)
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts


def smallest_linked(texts: list[str], threshold: float) -> list[int]:
    sets = [set(near_dedup.shingle_set(t.encode(), 5).tolist()) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(a & b)
            if common >= threshold * (len(a) + len(b) - common):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(texts))]


def test_crowded_groups_are_found_with_few_comparisons(spark, monkeypatch):
    compared, pairs_of = {}, near_dedup._with_centres

    def counted(members, turn):
        pairs = near_dedup.materialize(pairs_of(members, turn), "pairs")
        compared[size] = compared.get(size, 0) + pairs.count()
        return pairs

    monkeypatch.setattr(near_dedup, "_with_centres", counted)
    for size in (250, 750):
        texts = family(size, seed=size)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
        got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
        expected = smallest_linked(texts, 0.75)
        assert np.mean([got[i] == root for i, root in enumerate(expected)]) >= 0.95
        assert all(expected[i] == expected[root] for i, root in got.items())
    assert compared[750] < 4 * compared[250]


def test_no_link_is_lost_in_a_crowd_of_similar_texts(spark):
    texts = family(400, seed=5)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == dict(enumerate(smallest_linked(texts, 0.75)))


def test_texts_with_a_common_passage_are_not_all_compared(spark, monkeypatch):
    compared, confirm = [], near_dedup._Links.confirm

    def counted(links, pairs):
        pairs = near_dedup.materialize(pairs, "pairs")
        compared.append(pairs.count())
        return confirm(links, pairs)

    monkeypatch.setattr(near_dedup._Links, "confirm", counted)
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join([*passage, *(f"w{rng.randrange(10**6)}" for _ in range(30))]) for _ in range(500)]
    # Some with one more word at their end are the only ones that belong together.
    texts += [f"{text} more" for text in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: i if i < 500 else i - 500 for i in range(520)}
    assert compared[-1] < len(texts)
