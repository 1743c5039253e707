"""Corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Each applies one operator to the whole ``documents`` or ``pages`` table. Jobs that
need a tokenizer take its file, or find it in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import (
    decontamination, exact_dedup, html_extraction, lm_scoring, near_dedup, pair_encoding, piece_encoding, quality, secrets, substring_dedup, token_files,
)
from adpulse.session import new_run_dir
from adpulse.sources.tables import read_table


def _tokenizer(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of five words."""
    return near_dedup.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages that are repeated, and the digest of the rest."""
    return substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"), with_text=False)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extraction.extract_main_text(read_table(spark, tables_dir, "pages"))


def piece_round_trip(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document, with the text decoded from them."""
    model_file = _tokenizer(model_file, "piece_bpe_32k.model")
    return piece_encoding.decode_ids(piece_encoding.encode_texts(read_table(spark, tables_dir, "documents"), model_file), model_file)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every document; a fifth of them, chosen by id, is not learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return lm_scoring.score_texts(read_table(spark, tables_dir, "documents"), held_out)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return exact_dedup.report_exact_copies(read_table(spark, tables_dir, "documents"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The perplexity of every document under a model of trusted ones, and whether it is kept."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with sources as their owners."""
    return secrets.scan_secrets(read_table(spark, tables_dir, "documents"))


def token_id_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all documents, and report each document's place and checksum as read back from the files."""
    path = new_run_dir(spark, "token-ids")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_file, "word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pair_round_trip(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of the byte-pair token ids of every document and of the text decoded from them."""
    vocabulary = pair_encoding.read_vocabulary(_tokenizer(tokenizer_file, "byte_bpe_50k.json"))
    decoded = pair_encoding.decode_ids(pair_encoding.encode_texts(read_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
