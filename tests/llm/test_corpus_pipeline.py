"""The whole pipeline, stage by stage, on a table with nulls and repeated rows."""

import corpus_pipeline
from seismolake.llm.storage import staged


def test_stages_keep_the_columns_and_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    assert not docs.where("text rlike 'AKIA[A-Z0-9]{12}'").count()
    coded = corpus_pipeline.encode(spark, docs, folder)
    assert coded.count() == counts[4]


def test_only_the_duplicate_goes_where_texts_share_an_id(spark):
    first, other = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
    rows = [(3, first), (5, first.upper()), (5, other), (5, None), (7, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {tuple(r) for r in kept.collect()} == {(3, first), (5, other), (5, None)}


def test_whole_run_on_odd_rows(spark, data_dir):
    source = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = source.unionByName(source.limit(20)).union(source.limit(1).selectExpr("doc_id", "null", "null", "null", "null"))
    docs = staged(rows, "odd")
    for _, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, f"{data_dir}/sf0.001"), "odd")
    assert docs.count() > 0


def test_columns_of_any_name_and_type_pass(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr(
        "*", "1 AS `crawl date`", "2 AS `a.b`", "map('k', 1) AS size", "lang AS _content"
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, f"{data_dir}/sf0.001"), "columns")
        assert docs.columns == columns
    assert docs.where("`a.b` = 2 AND size['k'] = 1 AND `crawl date` = 1").count() == docs.count() > 0
