"""Each corpus operator over the whole of its table, with the columns that reports and checks need."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.llm.common import is_held_out, new_folder, read_table, saved
from deskmetrics.llm.fingerprints import fingerprint, replaced_tail, with_next
from deskmetrics.llm.html_text import fit_trees, main_text
from deskmetrics.llm.language_id import language, learn_languages
from deskmetrics.llm.merkle import digest, folded, with_proofs
from deskmetrics.llm.near_duplicates import near_duplicates
from deskmetrics.llm.packing import pack, token_pieces
from deskmetrics.llm.phrase_index import contamination
from deskmetrics.llm.quality import fit_quality, quality_score, text_statistics
from deskmetrics.llm.secret_scan import KINDS, fit_markov, secrets
from deskmetrics.llm.sharding import deal_into_shards
from deskmetrics.llm.token_alignment import token_alignment
from deskmetrics.llm.token_files import read_token_files, write_token_files

SHARDS = 24
ACCEPTED_QUALITY = 0.7


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return (pages.select("page_id", "url", main_text(F.col("html"), fit_trees(pages)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of 2048 tokens."""
    return pack(token_pieces(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of each fixed kind."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secrets(F.col("text"), fit_markov(docs)).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    known = learn_languages(docs.where(~is_held_out()))
    return (docs.select("doc_id", is_held_out().alias("held_out"), language(F.col("text"), known).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, so that shards hold nearly equal bytes and equal texts stay together."""
    return (deal_into_shards(read_table(spark, folder, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    # The texts are read once and never shuffled: labels join the few numbers that describe each.
    described = saved(docs.select("doc_id", is_held_out().alias("held_out"), text_statistics(F.col("text")).alias("statistics")))
    labels = read_table(spark, folder, "labels").where("quality in (0, 1)").select("doc_id", "quality").distinct()
    model = fit_quality(described.where("not held_out").join(labels, "doc_id"))
    return (described.select("doc_id", "held_out", quality_score(F.col("statistics"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED_QUALITY).cast("int")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint against that of an edited copy and of the next document.

    In the edited copy the start of the next document takes the place of the last third.
    """

    @F.pandas_udf("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    def compared(texts, followers):
        import hashlib

        import pandas as pd

        rows, last = [], (None, None)
        for text, follower in zip(texts, followers):
            own = last[1] if last[0] == text else fingerprint(text)
            after = fingerprint(follower)
            last = (follower, after)
            third = len(text) // 3
            start, tail = len(text) - third, follower[:third]
            edited = replaced_tail(text, start, tail, own)
            rows.append((len(text), hashlib.sha256((text[:start] + tail).encode("utf-8", "replace")).hexdigest(),
                         own.text(), edited.text(), own.likeness(edited), own.likeness(after)))
        return pd.DataFrame(rows, columns=["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    pairs = with_next(read_table(spark, folder, "documents"))
    return pairs.select("doc_id", compared("text", "next_text").alias("found")).select("doc_id", "found.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    return (contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                    F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one document that stays of each."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in one Merkle tree over all, and whether a third of them, with capitals lowered, still prove it."""

    def leaf(text: Column) -> Column:
        return digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = read_table(spark, folder, "documents").select(
        "doc_id", "lang", leaf(F.col("text")).alias("digest"), F.when(tampered, leaf(lowered)).alias("tampered"))
    beside = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return (with_proofs(leaves, F.col("lang"), "doc_id")
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                    folded(F.coalesce("tampered", "digest"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids as read back from the files they were written to."""
    files = write_token_files(read_table(spark, folder, "documents"), new_folder(spark, "tokens"), os.environ["TOKENIZER_DIR"])
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document."""
    found, _ = token_alignment(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    return found.withColumnRenamed("groups", "groups_sha256")
