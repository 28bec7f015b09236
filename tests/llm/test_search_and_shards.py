import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from paddock.llm.bitsliced import top_k
from paddock.llm.packing import pack
from paddock.llm.sharding import shard_by_bytes
from paddock.llm.spotsigs import edited_likeness, likeness, signatures, similar_documents
from paddock.llm.urls import Rule, judge


def test_top_k_equals_all_scores(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(0, 0.2, (400, 6))
    x[50:120] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in top_k(table, table.where("vec_id % 50 = 0"), k=7).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(x * 1024).astype(int)
    for q in range(0, 400, 50):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:7]
        assert got[q] == [(i, score[i]) for i in best]


def test_packing_round_trip(spark, prose):
    texts = [prose(i, n) for i, n in enumerate([3, 500, 0, 40, 1200])] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = sorted(pack(docs, length=64).collect(), key=lambda r: (r.sequence_id, r.offset))
    at = [r.sequence_id * 64 + r.offset for r in pieces]
    assert at == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        own = sorted((r for r in pieces if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]


def test_shards_hold_equal_bytes(spark, prose):
    texts = [prose(i, 20 + i % 30) for i in range(400)] + [prose(7, 25)] * 150 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_by_bytes(docs, shards=6).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sums = [sum(r.size for r in rows if r.shard == s) for s in range(6)]
    assert max(sums) - min(sums) < 0.05 * max(sums)
    for s in range(6):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    assert shard_by_bytes(docs.limit(0), shards=3).count() == 0


def test_rules_decide_before_the_trees(spark):
    urls = [f"http://s{i}.a.org/x{i}" for i in range(30)] + [f"https://b{i}.com/de/{i}?q=1" for i in range(30)]
    urls += ["HTTP://Sub.Example.ORG/es/1", "http://notorg/", None, "no host", "http://x.com/de", "http://a.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "com/de/")]
    found = {r.url: r for r in judge(pages, rules).collect()}
    assert (found[urls[60]].host, found[urls[60]].rule, found[urls[60]].verdict) == (
        "sub.example.org", "example.org/es/", "block")
    assert all(found[u].rule is None and found[u].verdict in ("allow", "block") for u in urls[61:])
    assert (found[None].host, found["no host"].path) == ("", "")


def test_fingerprints_tell_edits_from_other_texts(spark, prose):
    texts = [f"the {prose(i, 30)} and the {prose(i + 50, 30)} of {prose(i + 90, 30)}" for i in range(9)] + [None]
    rows = edited_likeness(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: r for r in rows}
    assert all(found[i].near_edited > found[i].near_next for i in range(9)) and len(found) == 10
    a, b = (signatures(t.encode()) for t in texts[:2])
    assert likeness(a, a) == 1 and likeness(a, b) == len(set(a) & set(b)) / len(set(a) | set(b))


def test_fingerprints_cover_texts_without_common_words(prose):
    words = prose(1, 90).split()
    a, edited, other = (signatures(" ".join(w).encode()) for w in (
        words, words[:60] + prose(2, 30).split(), words[:2] + prose(3, 88).split()))
    assert likeness(a, edited) > 0.4 and likeness(a, other) < 0.1


def test_similar_documents_equal_all_pairs(spark, prose):
    def text(i):
        words = prose(i % 12, 20 + 9 * (i % 12)).split()
        for j in range(i // 12):
            words[(7 * j + i) % len(words)] = f"new{i}x{j}"
        return "the " + " of ".join(" ".join(words[k:k + 3]) for k in range(0, len(words), 3))

    texts = [text(i) for i in range(96)] + [text(3), None, "", "the of", text(40)]
    docs = spark.createDataFrame([*enumerate(texts), (None, text(3))], "doc_id long, text string")
    marks = [signatures((t or "").encode()) for t in texts]
    first = [next(j for j in range(i + 1) if np.array_equal(marks[i], marks[j])) for i in range(len(texts))]
    for least in (0.5, 0.8):
        members, links = similar_documents(docs.withColumn("a", docs.text), least)
        assert sorted(map(tuple, members.collect())) == list(enumerate(first))
        reps = sorted(set(first))
        wanted = {(a, b): likeness(marks[a], marks[b]) for a in reps for b in reps if a < b}
        wanted = {pair: value for pair, value in wanted.items() if value >= least}
        found = links.collect()
        assert len(found) == len(wanted) > 10 and {(r.a, r.b): r.likeness for r in found} == wanted
    members, links = similar_documents(docs.limit(0))
    assert members.count() == links.count() == 0


def test_small_groups_of_equal_texts_stay_whole_and_rows_without_ids_are_dealt(spark, prose):
    pairs = [(i, prose(i // 2, 40)) for i in range(200)]
    rows = shard_by_bytes(spark.createDataFrame(pairs, "doc_id long, text string"), shards=5).collect()
    shard = {r.doc_id: r.shard for r in rows}
    assert all(shard[i] == shard[i + 1] for i in range(0, 200, 2))
    nameless = spark.createDataFrame([(None, prose(1, 40))] * 60 + pairs[:20], "doc_id long, text string")
    rows = shard_by_bytes(nameless.selectExpr("*", "1 AS place", "2 AS node"), shards=4).collect()
    sums = [sum(r.size for r in rows if r.shard == s) for s in range(4)]
    assert len(rows) == 80 and max(sums) < 1.3 * min(sums)


def test_repeated_ids_lose_no_neighbours(spark):
    rows = [(1, [1.0, 0.0])] * 6 + [(2, [0.5, 0.0]), (3, [0.4, 0.0]), (3, [0.4, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k(table, table.where("vec_id = 1"), k=3).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(1, 2), (1, 3), (1, 3)]
    assert top_k(table.limit(0), table, k=3).count() == top_k(table, table.limit(0), k=3).count() == 0
