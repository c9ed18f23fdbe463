from pyspark.sql import functions as F

import corpus_pipeline
from wxledger.session import read_table


def test_stages_keep_clean_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    labels = {r.doc_id: r.quality for r in read_table(spark, small_dir, "labels").collect()}
    columns, kept = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "test")
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[1] < kept[0] and kept[2] < kept[1] and kept[4] < kept[3]
    left = {r.doc_id for r in docs.collect()}
    good = [i for i, quality in labels.items() if quality]
    assert sum(i in left for i in good) > 0.6 * len(good)
    tokens = corpus_pipeline.tokenized(spark, docs, small_dir)
    assert {r.doc_id: r.text for r in tokens.collect()} == {r.doc_id: r.text for r in docs.collect()}


def test_empty_and_null_rows(spark, small_dir):
    # Rows made up for the test.
    empty = read_table(spark, small_dir, "documents").limit(0)
    rows = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "a", 0)], empty.schema)
    for docs in (empty, rows):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, small_dir).count() <= 2


def test_one_of_repeated_rows_stays(spark, small_dir):
    # Texts made up for the test: each row occurs twice, one text is long enough to be a repeated passage.
    texts = {1: " ".join(f"long{i}" for i in range(80)), 2: "a short text of seven words only"}
    rows = [(i, text, "en", "a", len(text)) for i, text in texts.items()] * 2
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, columns)
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.without_repeats):
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "test")
        assert sorted((r.doc_id, r.text) for r in docs.collect()) == sorted(texts.items())


def test_other_columns_may_have_any_name(spark, small_dir):
    # Columns named like those that the stages work with.
    names = ["kept", "n_words", "key", "row", "spans", "_text", "component_id"]
    docs = read_table(spark, small_dir, "documents").withColumns({name: F.col("doc_id") for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "test")
        assert docs.columns == columns
    assert docs.count() and docs.filter(" OR ".join(f"{name} <> doc_id" for name in names)).isEmpty()


def test_one_copy_of_a_passage_stays(spark, small_dir):
    # A passage made up for the test, in three documents.
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(i, f"begin{i} {passage} end{i}", "en", "a", 0) for i in range(3)]
    docs = spark.createDataFrame(rows, read_table(spark, small_dir, "documents").schema)
    texts = [r.text for r in corpus_pipeline.without_repeats(spark, docs, small_dir).collect()]
    assert len(texts) == 3 and sum(passage in text for text in texts) == 1
