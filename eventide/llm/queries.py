"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (bpe, decontaminate, host_rules, language, licenses, merkle, page_text, phrases,
                          quality_model, repeats, secret_scan, simhash, url_filter)
from eventide.sources.tables import table

#: Address rules: the longest one that fits decides.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents", "doc_id", "text")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding address rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = table(spark, folder, "pages", "page_id", "url")
    return url_filter.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def tokenize_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document's token count and digests of its token ids and of their decoded bytes."""
    encoder = bpe.Encoder(bpe.read_ranks(ranks or rank_file()))
    ids = bpe.token_ids(spark, encoder)
    digests = _documents(spark, folder).select("doc_id", bpe.round_trip_digests(spark, encoder, ids).alias("d"))
    return digests.select("doc_id", "d.*")


def rank_file() -> str:
    """The default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the bytes that repeat 50-byte strings of earlier documents, and what is left."""
    return repeats.remove(_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it and its host pass the quality rules."""
    return host_rules.judge(table(spark, folder, "documents", "doc_id", "source", "text"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words inside passages of test items, those items, and a verdict."""
    items = table(spark, folder, "benchmark", "item_id", "text")
    found = decontaminate.judge(decontaminate.find_passages(_documents(spark, folder), items))
    names = F.col("passages.items")
    return found.select("doc_id", "passages.n_words", "n_hit", F.size(names).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "contaminated")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near duplicates."""
    return simhash.near_duplicates(_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = table(spark, folder, "documents", "doc_id", "text", "lang")
    model = language.train(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language.predict(docs, model).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a model that never saw the held-out fifth's labels."""
    docs = _documents(spark, folder)
    model = quality_model.train(docs, table(spark, folder, "labels", "doc_id", "quality").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_model.score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the secrets that stand for themselves, and all spans with linked weak parts."""
    found = secret_scan.scan(_documents(spark, folder))
    sure = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", of("assign"), of("access"), of("hex"),
                        F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, where licence phrases stand and which licences it names."""
    found = licenses.find(_documents(spark, folder))
    exact = F.filter("places", lambda p: p["exact"])
    starts = F.transform(exact, lambda p: p["start"].cast("bigint"))
    names = F.array_sort(F.array_distinct(F.transform(exact, lambda p: p["label"])))
    return found.select("doc_id", "n_words", F.size(exact).cast("bigint").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        F.array_join(names, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
                        "score")


def audit_documents(docs: DataFrame, received_text: str = "received_text") -> DataFrame:
    """The manifest of ``docs`` with a proof for each row, checked against the text that was received for it."""
    values = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.withColumns({"leaf": merkle.leaf(*values, "text"), "received": merkle.leaf(*values, received_text)})
    return merkle.prove(rows, received="received")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most beyond chance."""
    found = phrases.top(phrases.collocations(table(spark, folder, "documents", "lang", "text")))
    return found.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = table(spark, folder, "pages", "page_id", "url", "html")
    found = pages.select("page_id", "url", page_text.extract(pages).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
