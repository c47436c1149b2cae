"""Prepares the documents of a folder for language-model training, stage by stage.

Each stage takes the rows that the one before it kept. The last one returns token ids.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from profilekit.llm.bpe import encode, read_ranks
from profilekit.llm.contamination import without_contamination
from profilekit.llm.lines import drop_template_lines
from profilekit.llm.queries import table
from profilekit.llm.simhash import keep_one_of_each
from profilekit.llm.storage import stored
from profilekit.llm.toxicity import without_toxic


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents; the classifiers learn from the labelled ones."""
    return without_toxic(docs, table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines whose template recurs across documents."""
    return drop_template_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return keep_one_of_each(docs, shingle=4, max_bits=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark text."""
    return without_contamination(docs, table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces the texts by token ids; TOKENIZER_DIR names the folder of the rank file."""
    return encode(docs, read_ranks(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents of the folder; each one's rows are written before the next begins."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
