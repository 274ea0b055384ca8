"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder of the
tables) and works on what the step before it kept; all but the last return the
columns of the documents table.  ``run`` applies them one after another and
stores each result in the shared work folder, so a later step that fails can
start from stored documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.llm import grading, jobs, mixing, packing, set_join, site_lines
from batchflow.llm.columns import read_table
from batchflow.operators import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the grader, trained on the labelled ones, finds to be good prose."""
    return grading.select_documents(spark, docs, jobs.ratings(spark, folder)).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that a source repeats on many documents; documents of nothing else go."""
    cleaned = site_lines.drop_site_lines(spark, docs).where((F.col("lines_dropped") == 0) | (F.trim("text") != ""))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word phrases."""
    return set_join.drop_similar(spark, docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mixed_documents(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packing.pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("keep_good", keep_good),
    ("drop_boilerplate", drop_boilerplate),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, folder), name)
    return docs
