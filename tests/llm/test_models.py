"""The trained models on held-out documents."""

from pyspark.sql import functions as F

from eventide.llm import language, queries, quality_model
from eventide.sources.tables import table
from tests.llm.rows import ODD, documents


def test_language_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = queries.identify_languages(spark, folder).where("held_out").join(table(spark, folder, "documents"), "doc_id")
    right, n = got.agg(F.count_if(F.expr("lang_pred = lang")), F.count("lang")).first()
    assert right >= 0.97 * n


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = queries.score_quality(spark, folder).where("held_out").join(table(spark, folder, "labels"), "doc_id")
    right, n = got.agg(F.count_if(F.expr("predicted = quality")), F.count("quality")).first()
    assert right >= 0.95 * n


def test_odd_rows(spark):
    docs = documents(spark, [*ODD, "½ ² ①", "x²"], clash=True)
    no_labels = spark.createDataFrame([], "doc_id bigint, quality int")
    model = quality_model.train(docs, no_labels)
    assert all(0 <= r.s <= 1 for r in docs.select(quality_model.score(docs, model).alias("s")).collect())
    known = language.train(docs)
    found = docs.select("text", language.predict(docs, known).alias("l")).collect()
    assert all((r.l.lang == "und") == (not any(map(str.isalpha, r.text or ""))) for r in found)
    assert all(0 <= r.l.score <= 1 for r in found)
    nothing = language.train(docs.limit(0))
    assert docs.select(language.predict(docs, nothing)["lang"].alias("x")).distinct().collect()[0].x == "und"


def test_rare_languages_are_learned(spark):
    rare = "id = 7777"
    docs = spark.range(15_000).selectExpr("id as doc_id", f"if({rare}, 'bb', 'aa') as lang",
                                          f"if({rare}, 'welb strum glorp', 'kato mika taki') as text")
    assert language.train(docs).languages == ["aa", "bb"]


def test_code_switched_text_is_labelled_in_parts():
    runs = [("aa", ["kato", "mika", "taki"] * 60), ("bb", ["welb", "strum", "glorp"] * 60)]
    model = language.LanguageModel(["aa", "bb"]).fit(runs)
    assert model.moves[0, 0] > model.moves[0, 1] and model.moves[1, 1] > model.moves[1, 0]
    text = ["kato mika taki " * 6 + "glorp strum " * 3]
    lang, score = language.Labeller(model).label(text)[0]
    assert lang == "aa" and 0.6 < score < 0.9
