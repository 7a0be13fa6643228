"""Cut the market datasets down to a ticker set and write them as vendor-style CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.sources.tables import Tables, ddl

# Datasets exported by ticker.
MARKET_DATASETS = ("daily_prices", "daily_ratios", "income_statements", "quarterly_ratios")

# Timestamps keep their microseconds.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV = {
    "sep": ";", "header": True, "timestampFormat": TIMESTAMPS,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def first_group_tickers(roster: DataFrame) -> DataFrame:
    """Distinct tickers of the roster group with the smallest group_id.

    The smallest id is a one-row aggregate, so broadcasting it is bounded.
    """
    first = roster.agg(F.min("group_id").alias("group_id"))
    return roster.join(F.broadcast(first), "group_id", "left_semi").select("ticker").distinct()


def export_ticker_subset(
    spark: SparkSession, tables: Tables, tickers: DataFrame, out_dir: str
) -> DataFrame:
    """Write every row of each market dataset whose ticker is in ``tickers``.

    One semicolon-separated CSV folder with a header per dataset under
    ``out_dir``; repeated rows are written as they are.  Returns, per dataset
    and ticker, the number of rows found in the written files.
    """
    counts = []
    for name in MARKET_DATASETS:
        path = f"{out_dir}/{name}"
        subset = tables[name].join(tickers.select("ticker"), "ticker", "left_semi")
        subset.write.mode("errorifexists").csv(path, **CSV)
        written = spark.read.schema(ddl(name)).csv(path, **CSV)
        counts.append(
            written.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("dataset"), "ticker", "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
