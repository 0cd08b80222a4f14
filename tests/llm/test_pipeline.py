import os

import corpus_pipeline
from quotelake.llm import decontaminate, set_join
from quotelake.llm.stored import stored


def test_each_stage_keeps_the_columns_and_does_its_work(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    columns, benchmark = docs.columns, corpus_pipeline.read_table(spark, folder, "benchmark")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == columns
        assert docs.count() > 50
        if name == "near_copies":
            assert set_join.similar_documents(docs).where("n_links > 0").isEmpty()
        if name == "benchmark_leaks":
            assert decontaminate.contamination(docs, benchmark).where("contaminated").isEmpty()


def test_odd_rows_pass_through_all_stages(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j k")], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    text = "the cat sat on the mat and then it ran to the door "
    rows = [(1, text, "en", None, None, 1), (1, text, "en", None, 5, 1), (2, None, None, "a", None, 1), (None, text * 9, None, "a", 3, 1)]
    rows += [(4, "a b c d e f g h i j k", "en", "a", 1, 1), (5, "", "en", "a", 0, 1), (6, text * 3000, "fr", "b", 1, 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score int"
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, str(tmp_path))
        docs.collect()
