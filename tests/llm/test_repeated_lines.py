"""Repeated runs of lines against a plain search for every run."""

import random

from salesframe.llm.repeated_lines import drop_repeated_runs


def plain(rows, least):
    """Texts without lines in later copies of any run of ``least`` words or more."""
    docs = [[(i, x) for i, x in enumerate((t or "").split("\n")) if x.split()] for _, t in rows]
    order = sorted(range(len(rows)), key=lambda r: (rows[r][0], r))
    seen, removed = set(), [set() for _ in rows]
    for r in order:
        for a in range(len(docs[r])):
            for b in range(a + 1, len(docs[r]) + 1):
                run = tuple(x for _, x in docs[r][a:b])
                if sum(len(x.split()) for x in run) >= least:
                    if run in seen:
                        removed[r] |= {i for i, _ in docs[r][a:b]}
                    seen.add(run)
    return [t and "\n".join(x for i, x in enumerate(t.split("\n")) if i not in removed[r]) for r, (_, t) in enumerate(rows)]


def test_runs_match_a_plain_search(spark):
    rng = random.Random(5)
    pool = [" ".join(rng.choices("abcdefg", k=rng.randint(1, 5))) for _ in range(8)] + ["", " "]
    rows = [(i // 2 * 2, "\n".join(rng.choices(pool, k=rng.randint(1, 14)))) for i in range(40)]
    rows += [(100, rows[3][1]), (101, None), (102, ""), (103, "x " * 9), (104, "y\n" + "x " * 9), (105, "\n".join(["z"] * 40))]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, line int").coalesce(1)
    got = drop_repeated_runs(docs, min_words=9)
    assert got.columns == ["doc_id", "text", "line", "clean_text", "n_removed"]
    assert [r["clean_text"] for r in sorted(got.collect(), key=lambda r: r["line"])] == plain(rows, 9)


def test_empty_table(spark):
    assert drop_repeated_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_long_texts(spark):
    # One text repeats a line of nine words 20,000 times; the other has as many lines of its own.
    rows = [(1, "a b c d e f g h i\n" * 20_000), (2, "\n".join(f"line {i}" for i in range(20_000)))]
    got = drop_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert got[1]["clean_text"] == rows[1][1]
    assert 0 < got[0]["clean_text"].count("a") <= 6
