"""Each stage of the corpus pipeline on made-up documents, and the columns that it hands on."""

import importlib.util
import os

import pytest

from paddock.llm.shared import table

HERE = os.path.dirname(os.path.abspath(__file__))


@pytest.fixture(scope="module")
def pipeline():
    path = os.path.join(HERE, "..", "..", "corpus_pipeline.py")
    spec = importlib.util.spec_from_file_location("corpus_pipeline", path)
    module = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(module)
    return module


@pytest.fixture(scope="module")
def folder(spark, prose, tmp_path_factory):
    """English-like and French-like texts, some with made-up insults, copies and a shared passage."""
    root = str(tmp_path_factory.mktemp("corpus"))
    accents = lambda text: text.translate(str.maketrans("aeiou", "àéèôù"))
    shared = prose(999, 60)
    rows = [(i, prose(i, 60) if i % 2 else accents(prose(i, 60)), "en" if i % 2 else "fr") for i in range(300)]
    toxic = [(300 + i, f"{prose(300 + i, 40)} {('grubble', 'snarfle')[i % 2]} {prose(700 + i, 9)}", "en") for i in range(60)]
    near = [(400, rows[1][1], "en"), (401, f"{prose(800, 40)} {shared}", "en"), (402, f"{prose(801, 40)} {shared}", "en"),
            (403, None, None), (404, "", "en"), (405, "12 34", None)]
    docs = [(i, t, lang, "s", len(t or "")) for i, t, lang in rows + toxic + near]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i >= 300)) for i in range(350)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_in_order(spark, pipeline, folder):
    docs = table(spark, folder, "documents")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and after.schema == docs.schema, name
        docs = after.checkpoint()
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    known = set(range(300)) | {400, 401, 402}
    assert set(kept["toxicity"]) == known | {403, 404, 405}
    assert set(kept["language"]) == known
    assert set(kept["near_duplicates"]) == known - {400}
    before, cut = kept["near_duplicates"], kept["repeated_passages"]
    assert {i for i in cut if cut[i] != before[i]} == {402} and len(cut[402]) < len(before[402]) - 300
    pieces = pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(cut)


def test_repeated_rows_stay_once(spark, pipeline, folder, prose):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(1, 50)), (None, prose(1, 50)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = pipeline.keep_one_of_near_duplicates(spark, docs, folder).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 0, 1]
