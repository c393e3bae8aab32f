"""Corpus jobs over a folder of tables: documents, benchmark and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardlake.llm import language, leakage, licenses, lines, near_duplicates, outliers, pieces, repeats, token_counts, token_files


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.held_out_languages(_documents(spark, sf_dir))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_documents(spark, sf_dir))


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the outlier verdict on every document."""
    return outliers.reject_outliers(_documents(spark, sf_dir))


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without passages that start earlier in the corpus."""
    return repeats.passage_digests(_documents(spark, sf_dir))


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices found in documents."""
    return licenses.find_licenses(_documents(spark, sf_dir), licenses.notices(spark))


def remove_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without lines that an earlier one holds."""
    return lines.line_digests(_documents(spark, sf_dir))


def report_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return leakage.contamination_report(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids and decoded text of every document, as digests."""
    return pieces.piece_digests(_documents(spark, sf_dir), tokenizer_path("piece_bpe_32k.model"))


def write_training_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of all documents, read back as check sums."""
    return token_files.token_file_digests(_documents(spark, sf_dir), tokenizer_path("byte_bpe_50k.json"))


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_documents(spark, sf_dir).select("doc_id", "text"),
                                     tokenizer_path("byte_bpe_50k.json")).drop("text")
