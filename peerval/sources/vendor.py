"""The vendor's quarterly files: one per statement family, for income statements and for ratios."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.operators.ingest import ingest_income_statements
from peerval.sources.tables import TABLES

KEY = ["ticker", "family", "report_date"]
CSV = {"sep": ";", "header": True, "quote": '"', "escape": '"'}


def column_name(header: str) -> str:
    """The column a vendor header stands for: ``Shares (Diluted)`` is shares_diluted."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")


def read_family_file(spark: SparkSession, path: str, table: str, family: str) -> DataFrame:
    """One file with typed columns, plus ``unreadable``: the row as JSON if a cell has a wrong type.

    Columns are found by header in any order; absent ones are null.
    """
    raw = spark.read.csv(path, **CSV)
    raw = raw.toDF(*map(column_name, raw.columns))
    types = {c: t for c, t in TABLES[table] if c != "family"}
    bad = [F.col(c).isNotNull() & F.col(c).try_cast(t).isNull() for c, t in types.items() if c in raw.columns]
    return raw.select(
        *[(F.col(c) if c in raw.columns else F.lit(None)).try_cast(t).alias(c) for c, t in types.items()],
        F.lit(family).alias("family"),
        F.when(reduce(lambda a, b: a | b, bad), F.to_json(F.struct("*"))).alias("unreadable"),
    )


def load_company_quarters(
    spark: SparkSession, income: dict[str, str], ratios: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Company quarters from both kinds of files, and the rows set aside.

    ``income`` and ``ratios`` map a family to its file.  A quarter has the
    current statement and the ratios, each null where its files lack it.  Rows
    with a cell that cannot be read are returned apart: family and row (JSON).
    """
    def read(files: dict[str, str], table: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [read_family_file(spark, p, table, f) for f, p in files.items()])

    statements, measures = read(income, "income_statements"), read(ratios, "quarterly_ratios")
    current = ingest_income_statements(statements.filter("unreadable is null"))
    names = [c for c, _ in TABLES["quarterly_ratios"] if c not in KEY]
    quarter = measures.filter("unreadable is null").dropDuplicates(KEY).select(*KEY, *names)
    loaded = current.join(quarter, KEY, "full").select(
        *KEY, "revenue", "net_income", "shares_diluted", "eps", *names
    )
    aside = [d.filter("unreadable is not null").select("family", F.col("unreadable").alias("row")) for d in (statements, measures)]
    return loaded, aside[0].unionByName(aside[1])
