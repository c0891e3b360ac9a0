"""The operators applied to a folder of tables: each function takes (spark, data_dir) and returns a DataFrame.

Texts and spans are reported as digests, so that results of different builds can be compared cheaply.
Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripscore.llm import (byte_bpe, cosine_groups, exact_dedup, imatch, importance, jaccard_join, language, line_dedup, merkle, packing,
                           personal_data, shard_tree, target_sampling)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, by checksum of doc_id, that language models never learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the lines that stay, how many it had and which went."""
    return line_dedup.drop_repeated_lines(_documents(spark, data_dir)).select("doc_id", "n_lines", "dropped", "text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of near duplicates and its number of links."""
    return jaccard_join.jaccard_groups(_documents(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every text, encoded and decoded again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode(byte_bpe.encode(_documents(spark, data_dir), ranks), ranks)
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of eight shards, and where it would be with a ninth in a region of its own."""
    placed = shard_tree.place_documents(_documents(spark, data_dir), shard_tree.even_tree(8), shard_tree.even_tree(9))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def documents_resampled_for_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weights of all documents, and a sample as large as the share of labelled documents that are good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality is not null")
    share = labels.agg(F.avg("quality").alias("share")).first()["share"]
    return importance.resample(_documents(spark, data_dir), labels.where("quality = 1"), 1.0 if share is None else share)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a network trained on the documents that aren't held out."""
    docs = _documents(spark, data_dir)
    found = language.predict(docs, language.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half is replaced by the next document's first half."""
    docs = _documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known, size = imatch.lexicon(docs), F.length("text")
    half = F.floor(size / 2).cast("int")
    own = imatch.add_fingerprint(docs, known)
    edited = (imatch.with_next(own, int(spark.conf.get("spark.sql.shuffle.partitions")), "text", "fingerprint")
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))))
    return imatch.add_fingerprint(edited, known, "edited", "edited_fingerprint").select("doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                         "edited_fingerprint", imatch.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                         imatch.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one of those with the same text stays."""
    return exact_dedup.exact_duplicates(_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_spans(_documents(spark, data_dir))
    joined = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2048, as pieces with their places and checksums."""
    packed = packing.pack_documents(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), keep_ids=False)
    return packed.select("doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector with its links to others at cosine 0.95 or more and the group they connect."""
    return cosine_groups.cosine_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's digests and proof in the manifest, and whether a trial change to a third of the texts is noticed.

    The change makes A-Z lower-case in the texts of documents whose checksum of doc_id can be divided by three.
    """
    docs = _documents(spark, data_dir)
    digest = lambda text: merkle.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"), F.when(changed, digest(lowered)).alias("changed_leaf"))
    proved = merkle.manifest(leaves).withColumn("folded_root", merkle.folded(F.coalesce("changed_leaf", "leaf"), F.col("proof")))
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_text(F.col("proof")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def documents_drawn_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words and word pairs look like those of the benchmark."""
    return target_sampling.sample_towards(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
