"""Prepare a training corpus: good documents, without repetitions or benchmark text, mixed by source.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; all
but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.llm import decontaminate, jaccard, lines, mixing, quality
from peerval.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier scores at 0.3 or more."""
    model = quality.train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality.score_quality(docs.withColumn("whole row", F.struct("*")), model)
    return scored.where("score >= 0.3").select("whole row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier place has too, also with small changes.

    A document of which nothing is left goes.
    """
    found = lines.dedup_lines(spark, docs)
    return found.where("n_removed = 0 or text rlike '[^\\\\s]'").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return jaccard.keep_one_of_each(docs, jaccard.link_near_copies(spark, docs))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    found = decontaminate.find_benchmark_text(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("hit id"), F.col("text_hash").alias("hit hash")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit id"]) & (F.xxhash64(docs["text"]) == hit["hit hash"]), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which a mix of sources, weighted 1, 2, 3 in turn, takes words, with their number.

    Documents without words stay.
    """
    return mixing.mix_documents(spark, docs, F.array("source")).where("taken > 0 or size = 0")


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_text),
    ("mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if i < len(STAGES) - 1:
            docs = materialize(docs, spark, f"stage-{name.replace(' ', '-')}")
    return docs
