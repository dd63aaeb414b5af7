"""The whole pipeline on small tables and on odd rows."""

import corpus_pipeline
from eventide.llm import decontaminate
from eventide.sources.tables import table
from tests.llm.rows import ODD, documents, prose


def test_stages_keep_columns_and_odd_rows_pass(spark, data_root):
    docs = documents(spark, [*ODD, prose(1), prose(1), prose(2)]).selectExpr("*", "length(text) as n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, f"{data_root}/sf0.001")
        assert out.schema.names == docs.schema.names
        assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0
    assert corpus_pipeline.tokenize(spark, docs, "").count() == docs.count()


def test_long_documents_lose_benchmark_passages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    item = table(spark, folder, "benchmark", "text").first().text
    docs = documents(spark, [f"{prose(1, 1500)} | {item} | {prose(2, 1500)}", prose(3), None])
    docs = docs.selectExpr("*", "length(text) as n_chars")
    kept = {r.doc_id: r for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()}
    words = decontaminate.words_of(kept[0].text)
    assert words == decontaminate.words_of(f"{prose(1, 1500)} {prose(2, 1500)}")
    assert kept[0].n_chars == len(kept[0].text) and kept[1].text == prose(3) and kept[2].text is None


def test_run(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 0 < out.count() < 200 and out.where("doc_id is null").count() == 0
