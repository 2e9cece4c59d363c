"""Fingerprints, phrase search and tool calls against plain versions; texts and transcripts are made up for the test."""

from __future__ import annotations

import json
import random

from deskmetrics.llm import phrase_index as P
from deskmetrics.llm.fingerprints import fingerprint, replaced_tail, with_next
from deskmetrics.llm.tool_calls import link_tool_calls

DOCS = "doc_id long, text string, item_id string"


def _same(a, b):
    return a.text() == b.text()


def test_fingerprints_are_sums_of_paragraphs():
    one, two = "first line here, with words\nsecond line of text", "third\n\nfourth line is a longer one"
    assert _same(fingerprint(f"{one}\n{two}"), fingerprint(one) + fingerprint(two))
    assert _same(fingerprint(f"{two}\n{one}"), fingerprint(f"{one}\n{two}"))
    assert _same(fingerprint(f"{one}\n{two}") - fingerprint(two), fingerprint(one))
    assert not _same(fingerprint(one), fingerprint(one + "."))
    for start in (0, 5, 27, 28, 30, len(one)):
        assert _same(replaced_tail(one, start, "new\nend", fingerprint(one)), fingerprint(one[:start] + "new\nend"))
    assert fingerprint(None).likeness(fingerprint("")) == 1 and fingerprint(one).likeness(fingerprint(two)) < 0.3


def test_repetition_keeps_texts_alike():
    for text, tail in (("the same line of text\n" * 40_000, "another text with words of its own"), (" ".join(f"w{k}" for k in range(300)) + " spam" * 3000, "eggs " * 900)):
        own = fingerprint(text)
        edited = replaced_tail(text, 2 * len(text) // 3, tail, own)
        assert own.likeness(edited) > 0.9
    doubled = fingerprint("a b c d\na b c d")
    assert _same(doubled, fingerprint("a b c d") + fingerprint("a b c d"))


def test_every_row_gets_the_next_text(spark):
    draw = random.Random(6)
    ids = draw.sample(range(-1000, 1000), 200)
    rows = [(k, draw.choice((None, f"text {k}")), "") for k in ids]
    order = sorted(rows, reverse=True, key=lambda r: r[0])
    want = {a[0]: (a[1] or "", b[1] or "") for a, b in zip(order, order[1:] + order[:1])}
    for lots in (1, 7, 500):
        got = with_next(spark.createDataFrame(rows, DOCS), lots).collect()
        assert len(got) == len(rows) and {r[0]: (r[1], r[2]) for r in got} == want
    assert [tuple(r) for r in with_next(spark.createDataFrame(rows[:1], DOCS)).collect()] == [(rows[0][0], rows[0][1] or "", rows[0][1] or "")]
    assert with_next(spark.createDataFrame([], DOCS)).count() == 0
    assert with_next(spark.createDataFrame([(None, "a", ""), (1, "b", ""), (1, "b", "")], DOCS)).count() == 3


def test_contamination_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(P, "SEGMENT_WORDS", 300)
    draw = random.Random(7)
    word = lambda: draw.choice(("ab", "C", "dé", "7", "x-y"))
    docs = [(k, " ".join(word() for _ in range(draw.choice((0, 3, 80)))), "") for k in range(60)] + [(None, "ab", ""), (3, None, "")]
    items = [(k, " ".join(word() for _ in range(draw.choice((1, 4, 9))))) for k in range(25)] + [(5, "ab C"), (99, None), (None, "ab")]
    want = []
    for doc_id, text, _ in docs:
        found, hit, seen = P.words(text), set(), set()
        for item, phrase in items:
            for window in P.windows(phrase, 4) if item is not None else ():
                for k in range(len(found) - len(window) + 1):
                    if found[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        seen.add(str(item))
        want.append((doc_id, len(found), len(hit), sorted(seen), bool(hit) and 20 * len(hit) >= len(found)))
    for at_once in (1000, 9):
        monkeypatch.setattr(P, "ITEMS_AT_ONCE", at_once)
        got = P.contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), 4).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    none = spark.createDataFrame([], DOCS)
    assert P.contamination(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert P.contamination(spark.createDataFrame(docs, DOCS), none.select("item_id", "text")).where("contaminated").count() == 0


def test_proximity_matches(spark):
    index = P.build_index(spark.createDataFrame([(1, "the red old fox ran", "")], DOCS))
    assert P.find_phrases(index, [(1, [b"red", b"fox"])]).count() == 0
    assert P.find_phrases(index, [(1, [b"red", b"fox"])], slop=1).count() > 0


def test_tool_calls(spark):
    def calls(*found):
        return json.dumps({"tool_calls": [{"id": k, "name": n, "arguments": a} for k, n, a in found]})

    rows = [
        (1, 1, "assistant", calls(("b", "add", {"y": 2, "x": {"$result": "a"}}), ("a", "add", {"x": 1, "y": "two"}))),
        (1, 2, "tool", json.dumps({"tool_call_id": "a", "content": "é"})), (1, 2, "tool", json.dumps({"tool_call_id": "a", "content": "é"})),
        (1, 3, "tool", json.dumps({"tool_call_id": "lost", "content": "?"})), (1, 4, "assistant", "plain words"), (1, 5, "user", None),
        (2, 1, "assistant", calls(("a", "gone", {}), ("c", "add", {"x": {"$result": "d"}, "y": 1}), ("d", "add", {"x": {"$result": "c"}, "y": 1}))),
        (None, None, None, None),
    ]
    schema = {"add": {"type": "object", "required": ["x", "y"], "properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}}}
    got = {(r["conv_id"], r["call_id"]): r for r in link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), schema).collect()}
    assert {k: (r["level"], r["status"], r["problem"]) for k, r in got.items()} == {
        (1, "a"): (0, "linked", "arguments.y: not of type integer"), (1, "b"): (1, "no_result", None), (1, "lost"): (0, "no_call", None),
        (2, "a"): (0, "no_result", "name: unknown tool"), (2, "c"): (None, "no_result", None), (2, "d"): (None, "no_result", None)}
    assert got[1, "a"]["message"] == '{"arguments":{"x":1,"y":"two"},"id":"a","name":"add","result":"é"}'


def test_calls_that_use_an_id_again(spark):
    def call(*arguments):
        return "assistant", json.dumps({"tool_calls": [{"id": "call_0", "name": "add", "arguments": {"x": x}} for x in arguments]})

    def result(content):
        return "tool", json.dumps({"tool_call_id": "call_0", "content": content})

    rows = [(1, 1, *call(1)), (1, 3, *call(3)), (1, 4, *result("c")), (1, 5, *call({"$result": "call_0"})), (1, 6, *result("e")), (1, 7, *result("f")),
            (2, 1, *call(1, 2)), (2, 1, *result("a")), (2, 1, *result("b")), (2, None, *call(9)), (2, None, *result("z"))]
    got = link_tool_calls(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), {"add": {}}).collect()
    found = [(r["conv_id"], r["turn"], r["level"], r["status"], json.loads(r["message"])["arguments"].get("x"), json.loads(r["message"])["result"]) for r in got]
    assert sorted(found, key=str) == sorted([
        (1, 1, 0, "no_result", 1, None), (1, 3, 0, "linked", 3, "c"), (1, 5, 1, "linked", {"$result": "call_0"}, "e"), (1, 7, 0, "no_call", None, "f"),
        (2, 1, 0, "linked", 1, "a"), (2, 1, 0, "linked", 2, "b"), (2, None, 0, "linked", 9, "z")], key=str)
