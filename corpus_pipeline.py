"""Prepare a text corpus for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the columns of ``documents``; the last one returns them encoded.  ``run``
writes every stage's result to the shared folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantfold.llm.decontamination import find_contamination
from quantfold.llm.kneser_ney import classify_quality
from quantfold.llm.near_duplicates import group_near_duplicates
from quantfold.llm.passages import remove_repeated_passages
from quantfold.llm.pieces import encode_pieces
from quantfold.session import job_dir


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``verdicts``; rows without doc_id can't be judged apart and go."""
    return docs.join(verdicts.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is unusual for trusted text of their language."""
    return _keep(docs, classify_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).where("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document."""
    return _keep(docs, group_near_duplicates(docs).where("kept")).dropDuplicates(["doc_id"])


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has; documents that consist of such passages go."""
    cut = remove_repeated_passages(docs).where("n_removed > 0").select("doc_id", "text").alias("cut")
    joined = docs.alias("whole").join(cut, F.expr("whole.doc_id = cut.doc_id"), "left").where("cut.text is null or cut.text <> ''")
    changed = {
        "text": F.coalesce("cut.text", "whole.text"),
        "n_chars": F.when(F.col("cut.text").isNotNull(), F.length("cut.text")).otherwise(F.col("whole.n_chars")).cast(docs.schema["n_chars"].dataType),
    }
    return joined.select(*[changed.get(c, F.col(f"whole.`{c}`")).alias(c) for c in docs.columns])


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return _keep(docs, find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("not contaminated"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that are left as subword ids."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), ("doc_id", "lang", "source")).drop("decoded")


STAGES = [
    ("quality classifier", quality),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", decontamination),
    ("subword encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
