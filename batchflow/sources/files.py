"""File and connector sources.

Any format Spark can read works here: parquet, orc, json, csv, text, xml, or a
connector such as jdbc.  Reading is lazy; only schema discovery touches files
before a sink asks for data.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.spec import Source, split_names


def project(df: DataFrame, columns) -> DataFrame:
    """Keep and order the listed columns; ``"*"`` or empty keeps all.

    Names are trimmed, and a dotted path selects a struct field under its own
    name (``contact.email`` gives ``email``).
    """
    names = split_names(columns)
    if not names or names == ("*",):
        return df
    return df.select(*[F.col(n) for n in names])


def load(spark: SparkSession, source: Source) -> DataFrame:
    """Read one source and apply its column list."""
    reader = spark.read.format(source.format)
    if source.schema is not None:
        reader = reader.schema(source.schema)
    if source.options:
        reader = reader.options(**dict(source.options))
    df = reader.load(source.path) if source.path else reader.load()
    return project(df, source.columns)


# Leaves of a query plan that hold no files.
_WITHOUT_FILES = ("LocalRelation", "LogicalRDD", "ExternalRDD", "Range", "OneRowRelation", "CTERelationRef", "EmptyRelation")


def read_paths(df: DataFrame) -> set[str]:
    """The folders and files that ``df`` reads, persisted or not: as named, not each file in them."""
    def plans(plan) -> Iterator:
        yield plan
        inner = plan.subqueriesAll()
        for i in range(inner.size()):
            yield inner.apply(i)

    found: set[str] = set()
    for plan in plans(df._jdf.queryExecution().analyzed()):
        leaves = plan.collectLeaves()
        for leaf in (leaves.apply(i) for i in range(leaves.size())):
            kind = leaf.getClass().getSimpleName()
            if kind == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
                roots = leaf.relation().location().rootPaths()
                found.update(roots.apply(i).toString() for i in range(roots.size()))
            elif kind not in _WITHOUT_FILES:
                found.update(df.inputFiles())
    return found


def table_sources(base: str, *names: str, fmt: str = "parquet") -> tuple[Source, ...]:
    """Sources for ``<base>/<name>.<fmt>`` tables, each published as frame and view ``name``."""
    return tuple(
        Source(path=f"{base}/{n}.{fmt}", format=fmt, output_df=n, output_alias=n) for n in names
    )
