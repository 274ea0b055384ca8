"""Jobs that apply the operators to the corpus tables, each a function (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.llm import (collocations, cosine_links, fill_middle, grading, host_reputation, license_scan, mixing, nearest, packing, set_join,
                           site_lines, token_counts, token_records)
from batchflow.llm.columns import read_table

# Rules of the URL filter: host, path and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, flagging those over 4096."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def find_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth one."""
    return nearest.nearest_vectors(spark, read_table(spark, folder, "embeddings"))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Grades of labelled documents: 0 for junk, 1 for toxic prose, 2 for good prose."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def select_good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are most likely good prose, with their grades."""
    chosen = grading.select_documents(spark, read_table(spark, folder, "documents"), ratings(spark, folder))
    return chosen.select("doc_id", "expected_grade", "top_probability")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, piece by piece."""
    return packing.pack_documents(spark, read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight."""
    return mixing.mix_sources(spark, read_table(spark, folder, "documents"))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word phrases."""
    return set_join.link_texts(spark, read_table(spark, folder, "documents"), words=3, percent=90)


def write_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a binary record of token ids, described as read back from the files."""
    return token_records.record_digests(spark, read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked by a cosine of 0.95 or more."""
    return cosine_links.link_vectors(spark, read_table(spark, folder, "embeddings"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every page's URL, by rule or by how many of its host's pages have text worth reading."""
    good = host_reputation.page_outcome(F.col("url"), F.col("html"))
    return host_reputation.filter_urls(spark, read_table(spark, folder, "pages"), URL_RULES, good)


def remove_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that its source repeats."""
    cleaned = site_lines.drop_site_lines(spark, read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "lines_dropped", "text")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations.find_collocations(spark, read_table(spark, folder, "documents"))


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document prepared for filling in its middle, with digests of the result and of the text restored from it."""
    docs = fill_middle.fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    restored = fill_middle.restored_text(docs["output"], docs["form"])
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    docs = license_scan.scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    named = F.filter("places", lambda p: p["named"])
    starts = F.transform(named, lambda p: p["start"].cast("long"))

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return docs.select("doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                       F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("places")).alias("labels"), "score")
