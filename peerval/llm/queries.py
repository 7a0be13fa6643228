"""The corpus jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.llm import decontaminate, fingerprints, jaccard, lines, mixing, passages, personal_data, quality, url_filter, warc
from peerval.session import materialize, work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, by trees that learn from four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    training = quality.training_rows(F.col("doc_id"), fold=0)
    model = quality.train_quality(docs, labels.where(training))
    return quality.score_quality(docs, model).select("doc_id", (~training).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, as classes named by the least doc_id."""
    classes = jaccard.link_near_copies(spark, _table(spark, folder, "documents"), words=3, percent=90)
    classes = materialize(classes, spark, "near-copies")
    # Written first, so that the join can split a class of very many documents.
    names = materialize(classes.groupBy("component").agg(F.min("doc_id").alias("component_id")), spark, "class-names")
    return classes.join(names, "component").select("doc_id", "n_shingles", "component_id")


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that stand in several documents, with the place that stays and those to remove."""
    return passages.find_repeated_passages(spark, _table(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses and numbers of persons in each document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, with its likeness to an edited copy and to the next document."""
    docs = _table(spark, folder, "documents")
    return fingerprints.fingerprint_edits(docs, buckets=min(1024, docs.count() // 1000 + 1))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with similar lines kept once."""
    return lines.dedup_lines(spark, _table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a web archive that holds all pages, written and read back."""
    path = work_path(spark, "web-archive")
    warc.write_archive(_table(spark, folder, "pages"), path)
    return warc.read_records(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark items, and which items."""
    found = decontaminate.find_benchmark_text(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_documents(spark, docs, F.array("source")).select("doc_id", "size", "source_size", "target", "taken")


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, the rule that fits its url, and whether the page is wanted."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    rules = {"com/": True, "example.com/en/": False, "www.example.com/en/": True, "net/es/": False, "net/fr/": False}
    judged = materialize(url_filter.judge_urls(spark, pages, rules), spark, "judged-urls")
    verdict = F.when(F.col("allowed"), "allow").otherwise("block").alias("verdict")
    return pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")).join(judged, "url").select("page_id", "host", "path", "rule", verdict)
