"""Near duplicates against a comparison of all pairs."""

import random
import re
from collections import Counter

import numpy as np

from salesframe.llm.near_copies import _rare_pairs, bag_signatures, drop_near_copies, near_copies


def bag(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def plain_classes(rows):
    """The smallest id of each row's class, by comparing all pairs."""
    bags, parent = [bag(t) for _, t in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            common, total = (bags[i] & bags[j]).total(), (bags[i] | bags[j]).total()
            if common >= 0.8 * total:
                parent[root(i)] = root(j)
    return {rows[i][0]: min(rows[j][0] for j in range(len(rows)) if root(j) == root(i)) for i in range(len(rows))}


def test_signatures_estimate_the_weighted_similarity():
    rng = np.random.default_rng(0)
    shingles = rng.integers(0, 2 ** 63, 60, dtype=np.uint64)
    one, two = rng.integers(1, 12, 60), rng.integers(1, 12, 60)
    both = bag_signatures(np.repeat([0, 1], 60), np.tile(shingles, 2), np.concatenate([one, two]), 2, 20_000)
    expected = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((both[0] == both[1]).mean() - expected) < 0.02


def test_classes_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(60, 200))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((rng.randrange(10 ** 9), " ".join(copy)))
    rows += [(5, None), (4, ""), (3, " "), (2, "few words"), (1, "few\\twords"), (6, "a " * 30_000), (7, "a " * 29_000), (8, "a " * 10_000)]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = plain_classes(rows)
    assert {r["doc_id"]: r["class_id"] for r in got} == want and len(got) == len(rows)
    sizes = Counter(want.values())
    assert all(r["class_size"] == sizes[r["class_id"]] and r["kept"] == (r["doc_id"] == r["class_id"]) for r in got)


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"word{i}" for i in range(100))
    docs = spark.createDataFrame([(2, text, 1), (1, text + " more", 2), (3, "another text", None)], "doc_id long, text string, node int")
    got = drop_near_copies(docs)
    assert got.columns == docs.columns and sorted(r["doc_id"] for r in got.collect()) == [1, 3]
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_texts_with_rare_shingles_in_common_meet(spark):
    """Every pair of bags at the given similarity is found, whichever shingles are rare."""
    rng = random.Random(11)
    base = list(range(60))
    bags = [[s if rng.random() > share else rng.randrange(10 ** 9) for s in base[:rng.randint(45, 60)]]
            for share in (0.02, 0.05, 0.1, 0.15) for _ in range(30)]
    bags = [list(dict.fromkeys(b)) for b in bags]
    apart = spark.createDataFrame([(i, i, len(b)) for i, b in enumerate(bags)], "node long, class long, size int")
    bag = spark.createDataFrame(list(enumerate(bags)), "node long, bag array<long>")
    found = {frozenset((r.node, r.b)) for r in _rare_pairs(apart, bag, 0.8).select("node", "b").collect()}
    alike = {frozenset((i, j)) for i in range(len(bags)) for j in range(i)
             if len({*bags[i]} & {*bags[j]}) >= 0.8 * len({*bags[i]} | {*bags[j]})}
    assert len(alike) > 100 and alike <= found
