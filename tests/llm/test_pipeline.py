import corpus_pipeline
from rows import ODD_TEXTS, documents, prose


def tables(spark, folder, texts):
    # "blarg" and "snorkle" stand in for abuse in these made-up texts.
    df = documents(spark, texts, sources=["ab"[i % 2] for i in range(len(texts))])
    df.write.parquet(f"{folder}/documents.parquet")
    df.selectExpr("doc_id", "CAST(text LIKE '%blarg%' AS INT) AS toxic").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_odd_rows_pass_through_all_stages(spark, tmp_path):
    texts = [prose(i, 60) + (" you blarg snorkle" if i % 4 == 0 else "") for i in range(120)] + [prose(1, 60), "  ".join(prose(2, 60).split(" "))] + ODD_TEXTS
    kept = corpus_pipeline.run(spark, tables(spark, tmp_path, texts))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "tokens"]
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert ids and not ids & {i for i in range(120) if i % 4 == 0} and not ids & {120, 121}


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).count() == 0
