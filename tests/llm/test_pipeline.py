import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(tmp_path_factory, data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stages_keep_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toPandas(), docs.schema)
        assert docs.columns == columns and 0 < docs.count() <= left, name
        left = docs.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.select("doc_id").distinct().count() == left
    assert corpus_pipeline.run(spark, folder).count() == last.count()


def test_stages_accept_odd_and_no_rows(spark, folder, odd_docs, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, folder).count() == 0
        assert stage(spark, odd_docs, folder).count() > 0
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_docs, folder)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [1, 2, 5, 7]


def test_documents_with_missing_and_repeated_ids(spark, tmp_path):
    # Documents and a credential made up for the test.
    passage = "seven grey herons waited beside the frozen mill until the evening bell"
    story = "a baker in the old town sells warm bread to early travellers every single day of the year"
    texts = [(None, "first text about rivers and boats"), (None, "second text on mountains and snow"), (3, "third text for gardens and rain"),
             (3, "fourth text with engines and oil"), (None, story), (None, story), (9, story), (None, f"so {passage} rang"),
             (3, f"then {passage} fell"), (None, "password = 0a1b2c3d4e5f60718293a4b5"), (3, "also token = 9f8e7d6c5b4a39281706f5e4")]
    docs = spark.createDataFrame([(i, t, "web") for i, t in texts], "doc_id long, text string, source string")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(single.collect(), key=str) == sorted([r for r in docs.collect() if r.text != story or r.doc_id == 9], key=str)
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t in texts if passage not in t)
    masked = corpus_pipeline.mask_secrets(spark, docs, str(tmp_path))
    assert sorted(r.text for r in masked.collect()) == sorted(
        [t for _, t in texts[:-2]] + ["password = [secret]", "also token = [secret]"])
