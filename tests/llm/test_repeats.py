"""Repeated passages against a plain search over all strings of 50 bytes."""

import re

import numpy as np

from paddock.llm.bwt import groups
from paddock.llm import repeats
from paddock.llm.repeats import without_repeats


def plain(rows, length):
    first = {}
    for i, text in sorted(rows):
        for at in range(len(text) - length + 1):
            first.setdefault(text[at:at + length], i)
    found = {}
    for i, text in rows:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        found[i] = (bytes(c for c, g in zip(text, gone) if not g),
                    [m.span() for m in re.finditer(b"\1+", bytes(gone))])
    return found


def test_groups_are_equal_strings():
    rng = np.random.default_rng(5)
    for _ in range(60):
        pieces = list({bytes(rng.integers(0, 2, rng.integers(1, 30)).astype(np.uint8)) for _ in range(8)})
        number = groups(np.frombuffer(b"".join(pieces), np.uint8), np.array(list(map(len, pieces))), 9)
        strings = [p[i:i + 9] for p in pieces for i in range(len(p))]
        pairs = {(s, n) for s, n in zip(strings, number.tolist()) if len(s) == 9}
        assert len({s for s, _ in pairs}) == len({n for _, n in pairs}) == len(pairs)
        assert all(n == -1 for s, n in zip(strings, number) if len(s) < 9)


def test_equals_plain_search(spark, prose):
    shared = prose(1, 40)
    texts = [prose(2, 300), shared + " " + prose(3, 50), prose(4, 30) + shared, shared, shared, "", "short",
             "é" * 80, prose(5, 20) + "é" * 70 + shared[20:], "ab" * 200, "ba" * 90, prose(2, 300)[77:900]]
    docs = spark.createDataFrame([(i * 7 - 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    want = plain([(i * 7 - 5, t.encode()) for i, t in enumerate(texts)], 50)
    got = without_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), [(s.start, s.end) for s in r.removed]) for r in got} == want


def test_odd_rows_keep_their_text(spark, prose):
    text = prose(9, 60)
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), bytes(r.kept).decode()) for r in got) == [
        (0, text), (1, text), (1, text), (2, ""), (3, "")]
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_periodic_passages_go_as_a_whole(spark, prose):
    rows = [(1, "-" * 70_000), (2, "-" * 70_000 + prose(1, 20))]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == {1: "-" * 70_000, 2: prose(1, 20)}


def test_a_passage_of_all_documents_is_passed_on_once(spark, prose):
    shared = prose(1, 60)
    texts = [f"{prose(i + 10, 9)} {shared} {prose(i + 900, 9)}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = repeats._found_anchors(docs, 1, 50).where("bucket >= 0")
    starts = sum(len(r.run) // 2 for r in found.collect())
    assert starts < 300 * 30  # those of the passage would be more
    want = plain([(i, t.encode()) for i, t in enumerate(texts)], 50)
    got = without_repeats(docs.withColumnRenamed("text", "__part"), text_col="__part").collect()
    assert {r.doc_id: (bytes(r.kept), [(s.start, s.end) for s in r.removed]) for r in got} == want


def test_texts_that_share_an_id_are_not_mistaken_for_each_other(spark, prose):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(1, b), (2, a), (2, b), (3, c)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in got) == sorted(rows)
