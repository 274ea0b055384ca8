"""Drop lines that a site repeats on many of its pages.

A line is boilerplate if it stands on more than a given share of the site's
pages: menus, notices and footers do, prose doesn't.  The frequency is relative
to the site, so a phrase that one site prints everywhere stays on the others.
Near copies of a page count as one page: what they share is their content.

All work is DataFrame expressions.  Lines travel as 64-bit hashes; texts are
never shuffled unless the boilerplate of all sites is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.operators import broadcast_if_small, cut_lineage

# Sites whose boilerplate may be copied to every executor: at most so many, of some hundred hashes each.
BROADCAST_SITES = 20_000

# Pages are near copies if one of BANDS samples of SAMPLE three-word phrases is the same.  With nine tenths of the phrases
# in common that is nearly sure, with half of them (a long menu, a short article) it happens to few pages.
BANDS, SAMPLE, SKETCH = 10, 8, 32


def phrase_samples(text: Column) -> Column:
    """Hashes of ``BANDS`` samples of a text's three-word phrases; a text of few phrases has all of them in each sample."""
    def phrases(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def samples(sketch: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(
            band, F.slice(F.sort_array(F.transform(sketch, lambda x: F.xxhash64(x, band))), 1, SAMPLE)))

    # Arrays of one element name a value, so that it is computed once and not for each phrase.
    sketch = F.transform(F.array(F.split(text, r"\s+")), lambda words: F.array_distinct(F.slice(F.sort_array(phrases(words)), 1, SKETCH)))
    return F.transform(sketch, samples)[0]


def different_pages(pages: DataFrame) -> DataFrame:
    """``source`` and ``_page`` of one page of each group of near copies.

    That is a page that comes first among all that share a sample with it, in
    every sample.  Groups are only ever aggregated, so their size doesn't matter.
    """
    samples = pages.select("source", "_page", F.posexplode(phrase_samples(F.col("text"))).alias("_band", "_sample"))
    first = samples.groupBy("source", "_band", "_sample").agg(F.min("_page").alias("_page"))
    return first.groupBy("source", "_page").agg(F.count("*").alias("_first")).where(F.col("_first") == BANDS).select("source", "_page")


def boilerplate_lines(spark: SparkSession, docs: DataFrame, ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """Per site, the hashes of its boilerplate lines: ``_site`` and ``_lines``.

    Copies and near copies of a page count as one page, since a page that was
    crawled or reprinted often is no template.  A site has at most (lines per page / ratio) such
    lines, which bounds the array.
    """
    pages = docs.where("source is not null and text is not null").select("source", "text", F.xxhash64("text").alias("_page"))
    lines = pages.select("source", "_page", F.explode(F.split("text", "\n")).alias("_line")).where("trim(_line) <> ''")
    lines = lines.select("source", "_page", F.xxhash64("_line").alias("_line")).distinct()
    different = cut_lineage(spark, different_pages(pages), "pages")
    seen = lines.join(different, ["source", "_page"], "left_semi").groupBy("source", "_line").agg(F.count("*").alias("_on")).where(F.col("_on") >= min_pages)
    totals = different.groupBy(F.col("source").alias("_site")).agg(F.count("*").alias("_pages"))
    common = seen.join(totals, seen["source"] == totals["_site"]).where(F.col("_on") > F.col("_pages") * ratio)
    return cut_lineage(spark, common.groupBy("_site").agg(F.collect_set("_line").alias("_lines")), "boilerplate")


def drop_site_lines(spark: SparkSession, docs: DataFrame, ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``lines_dropped`` added.

    ``source`` names the site.  All rows and columns stay.  Null texts and texts
    of null sources stay as they are, blank lines are never boilerplate, a text
    may become empty, and a line goes only where at least ``min_pages`` different
    pages of the site have it, near copies counted once.  Lines end at a line feed.
    """
    common = broadcast_if_small(boilerplate_lines(spark, docs, ratio, min_pages), BROADCAST_SITES)
    lines = F.split(docs["text"], "\n")
    hit = F.arrays_overlap(F.transform(lines, lambda x: F.xxhash64(x)), common["_lines"])
    rest = F.filter(lines, lambda x: ~F.array_contains(common["_lines"], F.xxhash64(x)))
    text = F.when(hit, F.array_join(rest, "\n")).otherwise(docs["text"])
    dropped = F.when(hit, F.size(lines) - F.size(rest)).otherwise(0)
    kept = [text.alias(c) if c == "text" else docs[c] for c in docs.columns if c != "lines_dropped"]
    return docs.join(common, docs["source"] == common["_site"], "left").select(*kept, dropped.alias("lines_dropped"))
