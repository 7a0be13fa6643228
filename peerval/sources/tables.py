"""Typed scans of the input tables.

Every table is read by column name and cast to a fixed schema, so files that
order or type their columns differently (Parquet, or the vendor's
semicolon-separated CSV) give the same DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.session import apply_session_conf

# Column names and Spark types of every input table.
TABLES: dict[str, list[tuple[str, str]]] = {
    "daily_prices": [
        ("ticker", "string"), ("company_id", "bigint"), ("price_date", "date"),
        ("open", "double"), ("low", "double"), ("high", "double"), ("close", "double"),
        ("adj_close", "double"), ("volume", "bigint"), ("dividend", "double"),
        ("shares_outstanding", "double"), ("load_id", "bigint"), ("loaded_at", "timestamp"),
    ],
    "daily_ratios": [
        ("ticker", "string"), ("price_date", "date"), ("market_cap", "double"),
        ("pe_ttm", "double"), ("ps_ttm", "double"), ("pb", "double"), ("ev_to_ebitda", "double"),
    ],
    "income_statements": [
        ("ticker", "string"), ("company_id", "bigint"), ("family", "string"),
        ("report_date", "date"), ("fiscal_year", "int"), ("fiscal_period", "string"),
        ("publish_date", "date"), ("restated_date", "date"), ("currency", "string"),
        ("shares_basic", "double"), ("shares_diluted", "double"), ("revenue", "double"),
        ("operating_income", "double"), ("net_income", "double"),
    ],
    "quarterly_ratios": [
        ("ticker", "string"), ("family", "string"), ("report_date", "date"),
        ("gross_margin", "double"), ("operating_margin", "double"), ("net_margin", "double"),
        ("return_on_equity", "double"), ("debt_to_equity", "double"),
    ],
    "companies": [
        ("ticker", "string"), ("company_id", "bigint"), ("company_name", "string"),
        ("industry_id", "bigint"), ("employees", "bigint"), ("business_summary", "string"),
    ],
    "industries": [("industry_id", "bigint"), ("sector", "string"), ("industry", "string")],
    "roster": [
        ("group_id", "bigint"), ("ticker", "string"), ("weight_score", "double"),
        ("evaluate", "string"), ("added_at", "timestamp"),
    ],
    "breaking_reports": [
        ("group_id", "bigint"), ("ticker", "string"), ("report_date", "date"),
        ("eps", "double"), ("revenue", "double"), ("dividend", "double"),
        ("entered_at", "timestamp"),
    ],
    "forecasts": [
        ("group_id", "bigint"), ("ticker", "string"), ("report_date", "date"),
        ("eps", "double"), ("revenue_millions", "double"), ("dividend", "double"),
    ],
    "forecast_history": [
        ("group_id", "bigint"), ("ticker", "string"), ("forecast_date", "date"),
        ("report_date", "date"), ("eps", "double"), ("revenue_millions", "double"),
        ("dividend", "double"),
    ],
    "api_responses": [
        ("response_id", "bigint"), ("endpoint", "string"), ("ticker", "string"),
        ("status", "int"), ("body", "string"), ("fetched_at", "timestamp"),
    ],
    "peer_groups": [
        ("group_id", "bigint"), ("user_id", "bigint"), ("name", "string"),
        ("years_requested", "int"), ("watchlist", "string"), ("created_at", "timestamp"),
    ],
    "group_changes": [
        ("change_id", "bigint"), ("op", "string"), ("id", "bigint"), ("user_id", "bigint"),
        ("name", "string"), ("years_requested", "int"), ("changed_at", "timestamp"),
    ],
}


def ddl(name: str) -> str:
    """The table's schema as a DDL string."""
    return ", ".join(f"{c} {t}" for c, t in TABLES[name])


def typed(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the table's columns by name; a malformed value becomes null."""
    return df.select([F.col(c).try_cast(t).alias(c) for c, t in TABLES[name]])


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``{root}/{name}.{fmt}``."""
    if fmt == "parquet":
        return typed(spark.read.parquet(f"{root}/{name}.parquet"), name)
    if fmt == "csv":
        return read_csv(spark, f"{root}/{name}.csv", name)
    raise ValueError(f"unsupported format {fmt!r}")


def read_csv(
    spark: SparkSession,
    path: str,
    name: str,
    sep: str = ";",
    header_map: dict[str, str] | None = None,
) -> DataFrame:
    """Read a semicolon-separated vendor file with a header row.

    ``header_map`` renames the file's headers (for example ``"Shares (Diluted)"``)
    to the table's column names before the typed selection.
    """
    raw = spark.read.csv(path, sep=sep, header=True)
    for source, target in (header_map or {}).items():
        if source in raw.columns:
            raw = raw.withColumnRenamed(source, target)
    return typed(raw, name)


class Tables:
    """Lazily read input tables of one data folder, each scanned once.

    Every job starts from them, so they bring peerval's settings to the session.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        apply_session_conf(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._cache[name]

    def replaced(self, **frames: DataFrame) -> Tables:
        """The same tables with some read from the given DataFrames."""
        other = Tables(self.spark, self.root, self.fmt)
        other._cache = self._cache | frames
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self[name]
        raise AttributeError(name)
