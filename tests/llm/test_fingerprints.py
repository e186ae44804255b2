"""Fingerprints and their components against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from salesframe.llm.components import components
from salesframe.llm.fingerprints import fingerprint_classes, near_fingerprints, near_groups

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(nodes, linked):
    """The smallest node that links connect each node with."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def near(a, b):
    return (a ^ b).bit_count() <= 3


def varied_prints(n, seed=0):
    """Fingerprints made up for the test: some far apart, some a few bits from others."""
    rng, prints = random.Random(seed), [0, (1 << 64) - 1]
    while len(prints) < n:
        start = rng.choice(prints) if rng.random() < 0.7 else rng.getrandbits(64)
        for b in rng.sample(range(64), rng.randint(1, 5)):
            start ^= 1 << b
        prints.append(start)
    return sorted(set(prints))


def test_texts_match_a_plain_version(spark):
    rng = random.Random(1)
    vocabulary = ["the", "The", "ÉTÉ", "été", "a", "b.", "İx", "long-word" * 9, "中文"]
    texts = [None, "", " \n\t", "one", "One two", "ONE  two\nthree", "İ \x0b K", " ", "x " * 5000]
    texts += [rng.choice([" ", "  ", "\n"]).join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(150)]
    texts += [texts[-1] + " more", texts[-2].upper(), texts[-3], None]
    rows = list(enumerate(texts))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    roots = plain_roots(sorted(prints), lambda a, b: near(prints[a], prints[b]))
    assert found == {i: (f"{prints[i]:016x}", roots[i]) for i in prints}


@pytest.mark.parametrize("tile", [8192, 7])
def test_near_fingerprints_connect_like_all_pairs(spark, tile):
    prints = varied_prints(400)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "p long").repartition(5), tile)
    roots = {r.node: r.root for r in components(links).collect()}
    unsigned = dict(zip(signed, prints))
    expected = plain_roots(signed, lambda a, b: near(unsigned[a], unsigned[b]))
    assert {s: roots.get(s, s) for s in signed} == expected


def test_groups_of_more_than_a_block_are_compared_whole():
    prints = np.array(varied_prints(300, 5), np.uint64)
    tile = np.sort(np.random.default_rng(0).choice([3, 5, 5, 5, 9], len(prints)))
    first = near_groups(tile, prints)
    rows = list(range(len(prints)))
    expected = plain_roots(rows, lambda a, b: tile[a] == tile[b] and near(int(prints[a]), int(prints[b])))
    assert first.tolist() == [expected[r] for r in rows]


def test_long_chains_have_one_root(spark):
    links = [(i, i + 1) for i in range(300)] + [(500, 500), (601, 600)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {600: 600, 601: 600}


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, "same words here", 1), (4, "same words here", 2), (4, "same words here", 3), (None, None, None)],
        "doc_id long, text string, print int").withColumnRenamed("print", "component_id")
    rows = [tuple(r) for r in fingerprint_classes(docs).collect()]
    assert sorted(rows, key=str) == sorted([(None, rows_print(rows, 4), 4), (4, rows_print(rows, 4), 4),
                                            (4, rows_print(rows, 4), 4), (None, "0" * 16, None)], key=str)
    assert fingerprint_classes(docs.limit(0)).count() == 0


def rows_print(rows, doc_id):
    return next(r[1] for r in rows if r[0] == doc_id)
