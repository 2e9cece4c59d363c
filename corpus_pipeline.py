"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before it kept and writes its own
result, so a stopped run loses one stage at most.  All stages but the last
return documents with their columns as they were.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.llm.common import read_table, shared_folder, without
from deskmetrics.llm.language_id import UNKNOWN, language, learn_languages
from deskmetrics.llm.near_duplicates import near_duplicates
from deskmetrics.llm.packing import pack, token_pieces
from deskmetrics.llm.phrase_index import contamination
from deskmetrics.llm.secret_scan import fit_markov, redacted


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: nulls, empty texts and texts without a letter.

    If no document names its language, nothing can be learned and all stay.
    """
    known = learn_languages(docs)
    if not known:
        return docs
    return docs.where(language(F.col("text"), known)["lang_pred"] != UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates, and one of repeated rows.

    Documents are near-duplicates from 80 % common shingles on.
    """
    kept = without(docs.where("doc_id is not null"), near_duplicates(docs, percent=80).where("not kept"))
    copy = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    once = kept.select(F.struct(*kept.columns).alias("row"), copy.alias("copy")).where("copy = 1").select("row.*")
    return once.unionByName(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    return without(docs, contamination(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    cleaned = docs.withColumn("text", redacted(F.col("text"), fit_markov(docs)))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack(token_pieces(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written to a new shared folder and read again."""
    docs, target = read_table(spark, folder, "documents"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
