from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == columns, name
        docs = docs.cache()
        assert 0.5 * kept < docs.count() <= kept, name
        kept = docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == kept


def test_other_columns_and_missing_labels(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred int, lines int, a int"
    texts = [" ".join(word + chr(97 + i) * 3 for word in "a few words that no other text has".split()) for i in range(6)]
    rows = [(i, texts[i], None, "s", 5, "given", i, 1, 2) for i in range(6)] + [(9, None, None, None, None, None, None, None, None)]
    spark.createDataFrame([(1, "an item that is nowhere else")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for table in (rows, []):
        docs = spark.createDataFrame(table, schema)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == spark.createDataFrame([], schema).columns, name
        assert {(r["doc_id"], r["score"], r["lang_pred"]) for r in docs.collect()} == {(r[0], "given", r[0]) for r in table[:-1]}
        assert corpus_pipeline.packed(spark, docs, str(tmp_path)).count() == len(table[:-1])
