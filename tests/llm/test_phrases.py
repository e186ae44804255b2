"""Collocations against counting every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from salesframe.llm.phrases import _counted, _full_slots, collocations


def plain_collocations(docs, support, listed):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inside = Counter()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        scored = []
        for p, a in candidates.items():
            if inside[p] < a:
                cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, rank, s[2].decode(), -s[1], s[3], s[4], totals[lang], -s[0]) for rank, s in enumerate(sorted(scored)[:listed], 1)]
    return sorted(rows)


def found(spark, docs, **settings):
    frame = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    return sorted(tuple(r) for r in collocations(frame, **settings).collect())


def made_up_docs(n, seed=2):
    rng = random.Random(seed)
    fixed = ["new york city", "a a a", "Ünter der Linde", "über\tall", "x_y z", "one two three four five six"]
    words = ["a", "b", "the", "The", "x_y", "Ü", "ü", "中", "new", "york"]
    return [(rng.choice(["en", "de", None, "und"]), "".join(
        rng.choice(fixed + words * 2) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for _ in range(rng.randint(0, 60)))) for _ in range(n)]


@pytest.mark.parametrize("shard_bytes, listed", [(32 << 20, 2000), (2000, 2000), (500, 7)])
def test_phrases_match_a_plain_version(spark, shard_bytes, listed):
    docs = made_up_docs(400) + [("en", None), (None, None), ("fr", " "), ("fr", None), ("en", "a " * 3000)]
    assert found(spark, docs, support=20, listed=listed, shard_bytes=shard_bytes) == plain_collocations(docs, 20, listed)


def test_no_phrases(spark):
    assert found(spark, []) == found(spark, [(None, None)]) == found(spark, [("en", "some words")]) == []


def test_rare_phrases_are_not_spelled_however_small_the_shards(spark):
    """Many words that occur once or twice, made up for the test, beside one frequent phrase."""
    docs = [("en", f"new york w{i} v{i} u{i % 1500}") for i in range(3000)]
    texts = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    spelled = texts.mapInArrow(_counted(_full_slots(texts, 100, 500), 500), "lang string, phrase string, a long")
    assert {r.phrase for r in spelled.select("phrase").distinct().collect()} - {""} >= {"new", "york", "new york"}
    assert spelled.select("phrase").distinct().count() < 100
