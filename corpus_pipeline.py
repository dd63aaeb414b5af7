"""Prepare a document table for training: filter, deduplicate, clean and tokenize it.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder with the other tables.  Stages are written as Parquet, so a
lost executor never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, decontaminate, quality_model, secret_scan, simhash
from eventide.llm.columns import fresh_name
from eventide.llm.queries import rank_file
from eventide.session import run_dir
from eventide.sources.tables import table

#: Documents with a lower quality score are rejected.
MIN_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality_model.train(docs, table(spark, folder, "labels", "doc_id", "quality"))
    return docs.where(quality_model.score(docs, model) >= MIN_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints lie within four bits, step by step."""
    return simhash.keep_one(docs, shingle=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of benchmark items; cut passages from the others."""
    items = table(spark, folder, "benchmark", "item_id", "text")
    out = fresh_name(docs, "passages")
    found = decontaminate.find_passages(docs, items, out=out)
    return decontaminate.cut(found.where(~decontaminate.is_contaminated(F.col(out))), out).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and linked credential parts by a mark."""
    return secret_scan.mask(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's id, language, source and token ids."""
    encoded = bpe.encode(docs, bpe.Encoder(bpe.read_ranks(rank_file())))
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokenized corpus: all stages in order over the whole document table."""
    docs, base = table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
