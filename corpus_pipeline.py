"""From raw documents to training tokens: the corpus stages in order.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it
kept. ``run`` writes every stage's documents once and starts the next one from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm import decontamination, exact_dedup, near_dedup, piece_encoding, quality
from adpulse.session import intermediate_tables
from adpulse.sources.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the trusted ones predicts well enough."""
    return quality.drop_low_quality(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of texts that share at least four fifths of their runs of five words."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of each document: ``doc_id, ids, n_tokens``."""
    return piece_encoding.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_prose),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; only the table of the last one is left behind."""
    docs = read_table(spark, tables_dir, "documents")
    last_name, last_stage = STAGES[-1]
    with intermediate_tables(spark) as write_result:
        for name, stage in STAGES[:-1]:
            with intermediate_tables(spark) as write_stage:
                docs = write_stage(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
        return write_result(last_stage(spark, docs, tables_dir), f"corpus-{last_name}")
