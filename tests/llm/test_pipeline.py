"""The whole way from documents to packed sequences, on made-up texts."""

import corpus_pipeline

from tests.llm.test_operators import prose


def write_tables(spark, folder: str, n: int) -> None:
    # Every fifth text is abusive (an invented word), every fifth a copy, every fifth a near copy.
    texts = [prose(i - i % 5, 60) + ["", " snorf blarg", "", " indeed", " Mr Foo Bar."][i % 5] for i in range(n)]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "1 as quality", "cast(doc_id % 5 = 1 as int) as toxic").write.parquet(
        f"{folder}/labels.parquet")


def test_pipeline_keeps_one_clean_text_of_each_group(spark, scratch):
    write_tables(spark, scratch, 200)
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {row.doc_id for row in packed} == set(range(0, 200, 5))
    assert all(row.offset + row.length <= 2048 for row in packed)


def test_pipeline_of_no_documents(spark, scratch):
    write_tables(spark, scratch, 1)
    spark.read.parquet(f"{scratch}/documents.parquet").limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    spark.read.parquet(f"{scratch}/labels.parquet").limit(0).write.parquet(f"{scratch}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
