"""The stages in a row: each works on what the one before it kept."""

import re

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark):
    clean = [" ".join(f"word{i}x{j}" for j in range(80)) for i in range(4)]
    texts = [clean[0], clean[0], clean[0] + " more", clean[1] + " me@x.org", "too short", None, clean[2].upper(), clean[3]]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        docs = after.checkpoint()
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[0, 1, 2, 3, 7], [0, 2, 3, 7], [0, 3, 7], [0, 3, 7]]
    masked = next(r["text"] for r in docs.collect() if r["doc_id"] == 3)
    assert re.fullmatch(r"(word1x\d+ ){80}\[EMAIL\]", masked)
    packed = corpus_pipeline.STAGES[4][1](spark, docs, "").collect()
    assert sorted({r["doc_id"] for r in packed}) == [0, 3, 7]
    assert all(len(r["ids"]) == r["length"] for r in packed)


def test_rows_with_shared_or_null_ids_are_told_apart(spark):
    a, b, c, d = (" ".join(f"word{i}x{j}" for j in range(80)) for i in range(4))
    rows = [(None, a), (None, a), (None, b), (1, c), (1, c), (1, d), (2, c + " more"), (None, b + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.exact_dedup(spark, docs, "").checkpoint()
    assert sorted(r["text"] for r in once.collect()) == sorted({t for _, t in rows})
    left = [r["text"] for r in corpus_pipeline.near_dedup(spark, once, "").collect()]
    assert sorted(t.removesuffix(" more") for t in left) == sorted([a, b, c, d])
