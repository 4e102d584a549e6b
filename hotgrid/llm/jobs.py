"""Corpus jobs of (spark, data_dir), each over a whole table of the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm import (
    conversation_repair,
    decontamination,
    language,
    language_model,
    line_dedup,
    near_duplicates,
    pieces,
    repetition,
    sentence_dedup,
    substring_dedup,
    term_search,
    token_files,
    url_rules,
)
from hotgrid.session import job_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words shared with benchmark passages, the items' ids as one digest, the verdict."""
    found = decontamination.find_test_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
        "longest_match",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that learns from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train(docs.where(~F.coalesce(held_out, F.lit(False))))
    found = language.identify(docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))), model, keep=["doc_id", "held_out"])
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and repetition counts of every document, and whether the quality rules keep it."""
    found = repetition.measure_repetition(_table(spark, data_dir, "documents"), keep=["doc_id"])
    found = found.withColumn("base_failed", repetition.fails_counts())
    return found.select(
        "row.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~repetition.is_repetitive()).alias("kept"),
        "repeat_chars",
        "longest_repeat",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and the group of near duplicates it is in."""
    found = near_duplicates.group_near_duplicates(_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what is left once passages that occur earlier in the corpus are cut out."""
    found = substring_dedup.remove_repeated_passages(_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select(
        "row.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the text without sentences in runs that occur earlier in the corpus."""
    found = sentence_dedup.remove_repeated_sentences(_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_sentences", "n_removed", F.col("kept").alias("text"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what is left without lines that documents with smaller ids have too."""
    found = line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation: faults of its turns, the cheapest edits, and the repaired turns as one digest."""
    found = conversation_repair.repair_conversations(turns, conversations)
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    digest = F.sha2(F.array_join(lines, "\n").cast("binary"), 256).alias("repaired_sha256")
    return found.select("row.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    documents, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    found = term_search.search(documents, items, keep=["doc_id"], keep_query=["item_id"])
    return found.select("query.item_id", "rank", "row.doc_id", "score")


#: Host, path and verdict of the rules that page urls are judged by.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, longest fitting rule and verdict of every page's url."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    found = url_rules.judge_urls(_table(spark, data_dir, "pages"), rules, keep=["page_id"])
    return found.select("row.page_id", "host", "path", "rule", "verdict")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, by a model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = _table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model, restaurants = language_model.train(docs.where(~F.col("held_out")))
    found = language_model.score_texts(docs, model, restaurants, keep=["doc_id", "held_out"])
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return found.select("row.doc_id", "row.held_out", "n_tokens", "n_known", train_tokens, "base_score", "score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled SentencePiece ids of every document, and whether they decode to its text."""
    found = pieces.encode(_table(spark, data_dir, "documents"), pieces.read_pieces(), keep=["doc_id"])
    return found.select("row.doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", "lossless")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read them back, and describe each document's ids."""
    path = job_dir(spark, "token-ids")
    token_files.write_tokens(_table(spark, data_dir, "documents"), path)
    found = token_files.read_tokens(spark, path)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
