"""Each stage of the corpus pipeline on a few made-up documents."""

import pytest

import corpus_pipeline as pipeline

ENGLISH = "the cat and the dog were in the house with their friends and looked out of the window at the rain "
GERMAN = "der hund und die katze waren mit ihren freunden im haus und sahen aus dem fenster in den regen "


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    benchmark = [(1, "one two three four five six seven eight nine ten eleven"), (2, None)]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    texts = [ENGLISH * 5, GERMAN * 5, ENGLISH * 5, None, "", "12 !", "so " + "one two three four five six seven eight nine ten"]
    rows = [(n, text, "de" if text and text.startswith("der") else "en", n) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[1]], "doc_id long, text string, lang string, n_words int")


@pytest.mark.parametrize("stage, kept", [
    (pipeline.drop_toxic, [0, 1, 1, 2, 3, 4, 5, 6]),  # nobody is labelled, so nothing is toxic
    (pipeline.drop_unidentified, [0, 1, 1, 2, 6]),
    (pipeline.drop_repeated, [0, 1, 3, 5, 6]),
    (pipeline.drop_benchmark_text, [0, 1, 1, 2, 3, 4, 5]),
    (pipeline.pack, [0, 1, 1, 2, 3, 4, 5, 6]),
])
def test_stages_keep_whole_documents(spark, docs, folder, stage, kept):
    found = stage(spark, docs, folder)
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == kept
    assert stage is pipeline.pack or found.columns == docs.columns
    assert stage(spark, docs.limit(0), folder).count() == 0
