"""The corpus pipeline, stage by stage.  Texts, addresses and labels are made up for the test."""

import random

import corpus_pipeline
import pytest


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with columns whose names the stages use too, and a benchmark."""
    dice = random.Random(6)
    words = {"en": "the house of green rivers and old stones under some cloud".split(),
             "de": "das haus der grünen flüsse und alten steine unter wolken".split()}
    item = " ".join(dice.choices(words["en"], k=30))
    long_text = " ".join(dice.choices([f"w{i}" for i in range(500)], k=300))
    rows = [(i, " ".join(dice.choices(words[lang], k=60)), lang) for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, long_text, "en"), (101, long_text + " end", "en"), (101, long_text + " end", "en"), (102, f"Before it {item} and after", "en"),
             (103, "Write to jo.doe@example.org or +49 30 1234567 about the green house", "en"), (104, None, "en"), (105, "", None),
             (106, "1234 5678", None), (None, "the old house without a number", "en")]
    path = str(tmp_path_factory.mktemp("corpus"))
    fields = "doc_id long, text string, lang string, source string, n_chars long, row string, ids int, spans string, component int"
    docs = spark.createDataFrame([(i, text, lang, None, len(text or ""), "r", 7, "s", 1) for i, text, lang in rows], fields)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (None, "x"), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.dtypes == before.dtypes
        left = {row.doc_id for row in after.select("doc_id").collect()}
        gone.append({row.doc_id for row in docs.select("doc_id").collect()} - left)
        docs = after
    assert gone == [{104, 105, 106}, {101}, {102}, set()]
    texts = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    masked = "Write to <email> or <phone> about the green house"
    assert texts[103] == (masked, len(masked)) and None in texts
    unchanged = {row.doc_id: row.text for row in before.collect() if row.doc_id in texts and row.doc_id != 103}
    assert {i: text for i, (text, _) in texts.items() if i != 103} == unchanged


def test_the_whole_pipeline_ends_with_exact_ids(spark, folder):
    done = corpus_pipeline.run(spark, folder)
    assert dict(done.dtypes)["ids"] == "array<int>" and done.columns.count("ids") == 1
    assert all(row.exact and row.ids for row in done.collect()) and done.count() == 83
