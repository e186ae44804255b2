"""Personal data against a plain search, and disclosing words on made-up texts."""

import hashlib
import re

import pytest

from salesframe.llm.personal_data import find_personal_data, mask_personal_data, run_personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m[0])]


# Made-up values: none belongs to a person.
TEXTS = [None, "", "a@b.c_d@e.f", "é🙂 x.y@mail.example.com.", "@a.b a@b a@b..c", "a@b.c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 0255.1.1.1",
         "1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1111 4111111111111112", "41111111111111111111 1", "+1 (386) 555-3733, +12",
         "++1 23456789", "+4111111111111111", "+1 " + "(" * 200, "7 " * 300, "x@" * 50,
         "+1-2 4111111111111111 me@x.org 10.0.0.1 you@x.org"]


def test_base_spans_match_a_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "spans int, text string")
    got = {r["row"]["spans"]: [tuple(s) for s in r["spans"]] for r in find_personal_data(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(TEXTS)}


def test_long_runs_take_no_long_time(spark):
    texts = ["+1 " + "(" * 20_000, "7 " * 30_000, "a" * 200_000, "1" * 100_000, "x@" * 5000]
    found = find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r["spans"] for r in found.collect()] == [[]] * len(texts)


def test_disclosing_words_are_found_everywhere(spark):
    rows = [f"{w} Zorbala wrote {v} from me@x.org {w}ly today" for w, v in zip(["Once", "Later", "Then", "Maybe"], "abcd")]
    copies = ["A copied Quandel line me@x.org stays a copy"] * 9
    others = ["today someone wrote from here", "Only Zorbala, ok", None] + ["wrote from today"] * 9
    docs = spark.createDataFrame([(t, 1) for t in rows + copies + others], "text string, n int")
    got = mask_personal_data(docs)
    assert got.columns == docs.columns
    texts = [r["text"] for r in got.collect()]
    assert texts.count("A copied Quandel line [EMAIL] stays a copy") == 9
    assert "Only [TERM], ok" in texts and "Once [TERM] wrote a from [EMAIL] Oncely today" in texts
    assert texts.count("wrote from today") == 9 and texts.count(None) == 1 and len(texts) == len(rows + copies + others)


def test_copies_neither_hide_a_disclosed_name_nor_disclose_a_word(spark):
    # Made-up letters: a name signs different ones, and one letter with it is copied often.
    letters = [f"{a} {b} {c} {a}ly {b}ly regards Zorbala me@x.org" for a, b, c in
               [("once", "later", "then"), ("maybe", "never", "soon"), ("green", "blue", "white"), ("north", "south", "east")]]
    far = "some words that keep both ends of this letter well apart from each other in every one of its many copies"
    copied = [f"Zorbala sends you this letter about the harbour {far} write to Zorbala at me@x.org"] * 100
    harbour = [f"{w} boats left the harbour {w}ly before {w}ness came" for w in ("two", "red", "old", "big", "slow", "fast")]
    copied += ["come and see our harbour or write to me@x.org today"] * 100
    docs = spark.createDataFrame([(t,) for t in letters + copied + harbour + ["only Zorbala here"]], "text string")
    texts = [r["text"] for r in mask_personal_data(docs).collect()]
    assert "only [TERM] here" in texts and not any("Zorbala" in t for t in texts)
    assert sum("harbour" in t for t in texts) == 206


def test_overlaps_and_empty_table(spark):
    docs = spark.createDataFrame([("call +4111111111111 or 4111111111111111 é",)], "text string")
    assert re.fullmatch(r"call \[\w+\] or \[CARD\] é", mask_personal_data(docs).first()[0])
    assert mask_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_stored_documents(spark, folder, request):
    folder = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    for r in run_personal_data(spark, folder).collect():
        spans = plain(texts[r["doc_id"]])
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r["base_sha256"] == hashlib.sha256(written.encode()).hexdigest() and r["spans"].startswith(written)
        assert [r[f"n_{k}"] for k in PATTERNS] == [sum(s[0] == k for s in spans) for k in PATTERNS]
