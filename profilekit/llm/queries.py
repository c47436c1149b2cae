"""Corpus jobs: each applies one operator to the tables of a folder and returns its result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profilekit.llm.bpe import decode, encode, read_ranks
from profilekit.llm.contamination import contamination_report
from profilekit.llm.language import identify_languages
from profilekit.llm.lines import drop_template_lines
from profilekit.llm.passages import remove_repeated_passages
from profilekit.llm.personal import KINDS, find_personal_data
from profilekit.llm.quality import judge_quality
from profilekit.llm.resampling import resample
from profilekit.llm.simhash import near_duplicates
from profilekit.llm.token_files import write_token_files
from profilekit.llm.toxicity import score_toxicity, train_toxicity
from profilekit.llm.urls import judge_urls


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 20 words or more that occur earlier in the corpus, as digests."""
    kept = remove_repeated_passages(table(spark, folder, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    found = near_duplicates(table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def byte_level_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens, and what they decode to, as digests.

    ``tokenizers`` is the folder that holds the rank file, by default the one that the environment
    variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(Path(tokenizers or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken")
    tokens = encode(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    digests = tokens.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"))
    return decode(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, ten words or a whole short item at a time."""
    found = contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"), width=10)
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated", "n_near")


def toxicity_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to hold insults, contempt and toxic text at all, and the verdict."""
    docs = table(spark, folder, "documents")
    scores = score_toxicity(docs, train_toxicity(docs, table(spark, folder, "labels")))
    return scores.withColumn("is_toxic", F.col("toxic") >= 0.5)


def documents_without_template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_template_lines(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and whether it passes the limits and the outlier test."""
    return judge_quality(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, by rule or by its likeness to URLs that rules judge."""
    return judge_urls(table(spark, folder, "pages"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts of the exact kinds, a digest of their places, and all spans."""
    found = find_personal_data(table(spark, folder, "documents"))
    exact = F.filter("spans", lambda s: s["kind"] < 4)
    kinds = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, with letters learned from the documents."""
    return identify_languages(table(spark, folder, "pages"), table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place in the written token files, and a checksum of the ids read back from there.

    ``tokenizers`` is the folder of the tokenizer's definition, by default the one that TOKENIZER_DIR names.
    """
    docs = table(spark, folder, "documents")
    definition = (Path(tokenizers or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    found = write_token_files(docs, definition, end_id=1).read(docs)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark items, and the rank of the twentieth that is drawn by it."""
    found = resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=5)
    return found.select("doc_id", "n_features", "weight", "score", "rank")
