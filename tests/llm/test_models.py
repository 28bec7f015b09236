"""Held-out accuracy of the language and toxicity models on invented texts."""

from paddock.llm import language, toxicity


def test_language_of_held_out_texts(spark, prose):
    other = lambda i, n: prose(i, n).translate(str.maketrans("aeiou", "öüäéè"))
    rows = [(i, (prose if i % 2 else other)(i, 30), "xx" if i % 2 else "yy") for i in range(80)]
    model = language.learn(spark.createDataFrame(rows[:60], "doc_id long, text string, lang string"))
    odd = [(90, None, None), (91, "123 !?", None), (92, "", "xx"), (93, prose(3, 60) + " " + other(4, 20), None)]
    docs = spark.createDataFrame(rows[60:] + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[60:])
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (90, 91, 92))
    assert found[93].lang_pred == "xx" and 0.5 < found[93].score < 0.95
    assert {r.doc_id for r in language.in_one_language(docs, model).collect()} == set(found) - {90, 91, 92}


def test_toxic_words_are_learned_in_a_chain(spark, prose):
    bad = ("grubble", "snarfle")  # invented insults
    text = lambda i: prose(i, 40) + (f" {bad[i % 8 // 4]} " + prose(i + 500, 9) if i % 4 == 0 else "")
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 8 == 0)) for i in range(300)] + [(7000, 1, None)],
                                   "doc_id long, rude int, toxic int")
    chain = toxicity.train(docs, labels, ["rude", "toxic"])
    found = {r.doc_id: r for r in toxicity.score(docs, chain).collect()}
    assert all((found[i].is_rude, found[i].is_toxic) == (i % 4 == 0, i % 8 == 0) for i in range(300, 400))
    assert not found[999].is_toxic
    assert toxicity.without(docs, chain, "toxic").count() == 401 - 50
    none = toxicity.train(docs, labels.limit(0), ["rude", "toxic"])
    assert toxicity.without(docs, none, "toxic").count() == 401


def test_rare_toxic_words_count_and_those_of_copies_do_not(spark, prose):
    rare = [f"grub{x}le" for x in "abcdefghijkl"]  # invented insults, each in five documents
    text = lambda i: prose(i, 40) + (f" {rare[i // 50]}" if i % 50 < 5 else "")
    rows = [(i, text(i), int(i % 50 < 5)) for i in range(600)]
    rows += [(1000 + i, f"{prose(7000, 60)} harmless {prose(i, 3)}", 1) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    words = toxicity.train(docs, docs, ["toxic"])[0].words
    assert {w.encode() for w in rare} <= words.keys() and b"harmless" not in words
