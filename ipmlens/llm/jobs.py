"""Corpus jobs: each reads its tables from a folder, applies one operator and returns its result."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ipmlens.llm import (
    bpe, chat_trees, collocations, conversation_repair, decontamination, html_text, near_duplicates, pii, quality,
    substring_dedup, topk, toxicity, warc,
)
from ipmlens.llm.digests import joined_digest
from ipmlens.session import work_dir

#: From this score on a text counts as good.
GOOD_FROM = 0.3
#: One row in so many asks for its nearest neighbours.
QUERY_EVERY = 50


def toxicity_categories() -> dict[str, Column]:
    """Labelled categories in prediction order; junk comes first, since its symbols hide words."""
    return {"junk": 1 - F.col("quality"), "toxic": F.col("toxic")}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a chain fitted on the labelled ones."""
    docs = _table(spark, folder, "documents")
    chain = toxicity.learn_chain(docs, _table(spark, folder, "labels"), toxicity_categories())
    return toxicity.score_toxicity(docs, chain)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    vocabulary = bpe.vocabulary(tokenizers)
    encoded = bpe.encode_documents(_table(spark, folder, "documents"), vocabulary)
    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record in a new set of WARC archives says."""
    pages = _table(spark, folder, "pages")
    archives = warc.write_archives(pages, warc.archive_folder(pages))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they cover."""
    return decontamination.find_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in every document, by kind, and the words that disclose one."""
    found = pii.personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in pii.PATTERNS]
    counts = [(F.size("found") - n).cast("long").alias(f"n_{kind}") for kind, n in zip(pii.PATTERNS, counts)]
    return found.select("doc_id", "found", pii.terms_by_kind(F.col("terms")).alias("terms")).select(
        "doc_id", *counts, F.sha2(pii.span_text(F.col("found")), 256).alias("base_sha256"),
        pii.span_text(F.concat("found", "terms")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one has, with a digest of the words left."""
    return substring_dedup.remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in every language of the documents."""
    return collocations.mine_phrases(_table(spark, folder, "documents"))


def conversation_digests(turns: DataFrame, part_chars: int = chat_trees.PART_CHARS) -> DataFrame:
    """Format conversations as prefix trees, then say what can be read back from the sequences.

    Per conversation: its turns and the text under its loss mask, each as count and SHA-256, and its formatted length.
    """
    spark = turns.sparkSession
    folder = f"{work_dir(spark, 'chat-trees')}/sequences"
    chat_trees.format_conversations(turns, part_chars=part_chars).write.parquet(folder)
    sequences = spark.read.parquet(folder)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")

    def read(rows: DataFrame) -> DataFrame:
        return chat_trees.read_conversations(rows).select(
            "conv_id", "part", "parts", F.size("turns").cast("long").alias("n_turns"), said.alias("said"), "learnt",
            "formatted_chars")

    whole = read(sequences).where("parts = 1").select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
    # The texts of conversations in several parts are digested part by part.
    parted = read(sequences.where(F.exists("conversations", lambda c: c["parts"] > 1))).where("parts > 1")
    sums = parted.groupBy("conv_id").agg(F.sum("n_turns").alias("n_turns"), F.sum("formatted_chars").alias("formatted_chars"))
    texts = joined_digest(parted, "conv_id", "part", "said").select("conv_id", F.col("sha256").alias("turns_sha256"))
    learnt = joined_digest(parted, "conv_id", "part", "learnt").select(
        "conv_id", F.col("chars").alias("loss_chars"), F.col("sha256").alias("loss_sha256"))
    return whole.unionByName(sums.join(texts, "conv_id").join(learnt, "conv_id"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a digest of the mended turns."""
    reports, mended = conversation_repair.repair_conversations(turns)
    lines = mended.withColumn("line", F.concat(
        F.when(F.col("place") > 0, "\n").otherwise(""), F.col("role"), F.lit(":"), F.col("text")))
    digests = joined_digest(lines, "conv_id", "place", "line").select("conv_id", F.col("sha256").alias("repaired_sha256"))
    return reports.join(digests, "conv_id", "left").fillna({"repaired_sha256": hashlib.sha256().hexdigest()})
