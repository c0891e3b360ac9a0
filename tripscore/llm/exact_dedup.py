"""Exact duplicates of whole texts, also where one text makes up much of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def exact_duplicates(docs: DataFrame, normalise=lambda text: text, salts: int = 8) -> DataFrame:
    """Which row stays of each group of equal texts: the one with the largest doc_id.

    Texts are combined in three steps that each compare the full text: within every task before
    anything is moved, then within (digest, salt), then the winners of the salts.  So even a text
    that fills a third of the corpus reaches a task only as a few rows.  Rows then find their group by
    SHA-256 digest, in a join that Spark can split where a digest is frequent.

    Returns one row per document: doc_id, keep_id, group_size, kept and text_sha256.  ``normalise``
    maps the text column to what is compared.  A null text counts as empty.  Rows that repeat doc_id and
    text all count in ``group_size`` and are all kept if their doc_id is.  A row without doc_id
    stays only if no row of its group has one.
    """
    text: Column = normalise(F.coalesce("text", F.lit("")))
    keyed = docs.select("doc_id", text.alias("text")).withColumn("digest", F.sha2("text", 256))
    salted = keyed.withColumn("salt", F.spark_partition_id() % salts).groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")).drop("text")
    return keyed.select("doc_id", "digest").join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """The documents whose row stays, with all their columns."""
    dropped = exact_duplicates(docs, **settings).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
