"""Suggest what an analyst may have meant or missed in a roster."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerval.operators.blocks import in_blocks


def typed_alike(ticker: Column) -> Column:
    """A ticker without white space and in upper case."""
    return F.upper(F.regexp_replace(ticker, r"(?U)\s", ""))


def with_one_deleted(text: Column) -> Column:
    """The text itself and each text that lacks one of its characters.

    Texts that one insertion, deletion or replacement turns into each other
    have one of these in common.
    """
    size = F.char_length(text)
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(size, F.lit(1))), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size)))
    return F.array_distinct(F.concat(F.array(text), shorter))


def roster_ticker_suggestions(admission: DataFrame, companies: DataFrame, roster: DataFrame) -> DataFrame:
    """Listed tickers at most one typing error away from each unknown roster ticker.

    Blanks and case do not count.  All companies at the smallest distance are
    suggested; a ticker without any keeps a row of nulls.  Both sides meet by
    the forms that lack one character, so no pair of unlike tickers is compared.
    """
    unknown = admission.where("status = 'unknown_company'").select("group_id", "ticker").distinct()
    typed = unknown.select("ticker").distinct().withColumn("typed", typed_alike(F.col("ticker")))
    listed = companies.select(F.col("ticker").alias("suggestion")).distinct().withColumn("listed", typed_alike(F.col("suggestion")))
    near = typed.withColumn("form", F.explode(with_one_deleted(F.col("typed")))).join(
        listed.withColumn("form", F.explode(with_one_deleted(F.col("listed")))), "form"
    )
    distance = F.levenshtein("typed", "listed")
    found = near.select("ticker", "suggestion", distance.alias("distance")).where("distance <= 1").distinct()
    closest = found.groupBy("ticker").agg(F.min("distance").alias("distance"))
    members = roster.select("group_id", F.col("ticker").alias("suggestion"), F.lit(True).alias("_member")).distinct()
    return (
        unknown.join(found.join(closest, ["ticker", "distance"]), "ticker", "left")
        .join(members, ["group_id", "suggestion"], "left")
        .select(
            "group_id", "ticker", "suggestion", "distance",
            F.when(F.col("suggestion").isNotNull(), F.coalesce("_member", F.lit(False))).alias("already_member"),
        )
    )


def word_weights(companies: DataFrame) -> DataFrame:
    """(ticker, words, weights) of each company's description; words are hashed.

    A word weighs its number of occurrences times the log of how rare it is
    among the companies.  Words that all companies use weigh nothing and are left out.
    """
    found = F.regexp_extract_all("business_summary", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    words = companies.dropDuplicates(["ticker"]).select("ticker", F.explode(found).alias("word")).select("ticker", F.lower("word").alias("word"))
    counts = words.groupBy("ticker", "word").count()
    described = counts.agg(F.count_distinct("ticker")).scalar()
    rarity = counts.groupBy("word").agg(F.log(described / F.count("*")).alias("rarity")).where("rarity > 0")
    weighted = F.struct(F.xxhash64("word").alias("word"), (F.col("count") * F.col("rarity")).alias("weight"))
    return counts.join(rarity, "word").groupBy("ticker").agg(F.collect_list(weighted).alias("w")).select(
        "ticker", F.col("w.word").alias("words"), F.col("w.weight").alias("weights")
    )


def _most_alike(n: int):
    """The ``n`` other companies of a block that are most like each of its targets."""

    def most_alike(rows: pd.DataFrame) -> pd.DataFrame:
        is_target = rows["is_target"].to_numpy(bool)
        targets, others = rows[is_target], rows[~is_target]
        known = np.unique(np.concatenate([*targets["words"], np.zeros(0, np.int64)]))
        table = np.zeros((len(targets), len(known) + 1))
        for i, (words, weights) in enumerate(zip(targets["words"], targets["weights"])):
            table[i, np.searchsorted(known, words)] = weights / np.linalg.norm(weights)
        alike = np.zeros((len(targets), len(others)))
        for j, (words, weights) in enumerate(zip(others["words"], others["weights"])):
            at = np.searchsorted(known, words)
            at[~np.isin(words, known)] = len(known)
            alike[:, j] = table[:, at] @ (weights / np.linalg.norm(weights))
        tickers = others["ticker"].to_numpy()
        asked, found, values = [], [], []
        for ticker, similarity in zip(targets["ticker"], alike):
            best = np.lexsort((tickers, -similarity.round(12)))[:n]
            best = best[similarity[best] > 0]
            asked.extend([ticker] * len(best))
            found.extend(tickers[best])
            values.extend(similarity[best])
        return pd.DataFrame({"ticker": asked, "suggestion": found, "similarity": values}).astype({"ticker": object, "suggestion": object})

    return most_alike


def peer_suggestions(targets: DataFrame, roster: DataFrame, companies: DataFrame, able: DataFrame, n: int = 10, block: int = 256) -> DataFrame:
    """The ``n`` companies outside each target's group whose descriptions are most like its own.

    ``able`` holds the tickers that may be suggested.  Similarity is the cosine
    of the word weights; ties (to 12 digits) go to the smaller ticker.  Targets
    meet all companies in blocks, and a block returns as many of the best as
    could be left after the largest roster is taken out, so none is missed.
    """
    weights = word_weights(companies).withColumn("all", F.lit(0))
    members = roster.select("group_id", F.col("ticker").alias("suggestion")).distinct()
    largest = members.groupBy("group_id").count().agg(F.max("count")).first()[0] or 0
    asked = weights.join(targets.select("ticker").distinct(), "ticker", "left_semi")
    best = in_blocks(asked, weights.join(able, "ticker", "left_semi"), "all", block).groupBy("block_row", "block_column").applyInPandas(
        _most_alike(n + largest), "ticker string, suggestion string, similarity double"
    )
    found = targets.select("group_id", "ticker").join(best, "ticker").join(members, ["group_id", "suggestion"], "left_anti")
    order = Window.partitionBy("group_id", "ticker").orderBy(F.desc(F.round("similarity", 12)), "suggestion")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "group_id", F.col("ticker").alias("target"), "rank", "suggestion", "similarity"
    )
