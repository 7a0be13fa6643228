"""Decide from its address whether a page is wanted: by rules, else by the words in host and path.

Host names run words together, so each is split into the most probable sequence
of words, judged by how often the pages' own texts use them.  Naive Bayes learns
from the addresses that a rule decides which words speak for or against a page,
and judges the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.session import materialize

# A host name's part has at most 63 characters; longer runs of letters stay whole.
LONGEST_NAME = 63
PIECE = r"\p{L}+|\p{N}+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    part = lambda i: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule, written like ``example.com/shop/``, that fits; else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    Among rules of one length that with the longer host comes first.
    """
    fitting = []
    for rule in sorted(set(rules), key=lambda r: (-len(r), -r.index("/"), r)):
        name, start = rule[: rule.index("/")], rule[rule.index("/") :]
        fitting.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(start), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def count_words(html: Column, pages: DataFrame) -> DataFrame:
    """(word, n): how often the visible texts have each word that fits into a host name."""
    text = F.regexp_replace(F.lower(html), r"(?s)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    words = pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word"))
    return words.where(F.char_length("word").between(1, LONGEST_NAME)).groupBy("word").agg(F.count("*").alias("n"))


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words that make up ``name``.

    A word's probability is its share of all ``total`` words; that of a word never
    met falls tenfold with each letter.  Ties go to the longer last word.
    """
    best, cut = [0.0], [0]
    for stop in range(1, len(name) + 1):
        scores = []
        for start in range(stop):
            n = counts.get(name[start:stop])
            scores.append(best[start] + (math.log10(n) if n else 1 - (stop - start)) - math.log10(total))
        top = max(range(stop), key=scores.__getitem__)
        best.append(scores[top])
        cut.append(top)
    words, stop = [], len(name)
    while stop:
        words.append(name[cut[stop] : stop])
        stop = cut[stop]
    return words[::-1]


def _split_names(total: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [split_name(name, {x["word"]: x["n"] for x in known}, total) for name, known in zip(batch.column("name").to_pylist(), batch.column("known").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return split


def segment_names(spark: SparkSession, names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) of each distinct name of which a part is a known word; ``counts`` has (word, n)."""
    total = counts.agg(F.sum("n")).first()[0] or 1
    parts = F.expr("array_distinct(flatten(transform(sequence(1, char_length(name)), i -> transform(sequence(1, char_length(name) - i + 1), n -> substring(name, i, n)))))")
    held = names.where(F.char_length("name").between(1, LONGEST_NAME)).distinct().select("name", F.explode(parts).alias("word")).join(counts, "word")
    known = held.groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))
    return known.mapInArrow(_split_names(total), "name string, words array<string>")


def _tokens(spark: SparkSession, urls: DataFrame, counts: DataFrame) -> DataFrame:
    """(url, rule, token) for each word of host and path; numbers count as one word."""
    pieces = lambda c: F.regexp_extract_all(F.lower(c), F.lit(PIECE), F.lit(0))
    number = lambda c: F.when(F.col(c).rlike(r"^\p{N}"), F.lit("0")).otherwise(F.col(c))
    names = materialize(urls.select("host").distinct().select("host", F.explode(pieces("host")).alias("name")), spark, "host-names")
    split = materialize(segment_names(spark, names.select("name"), counts), spark, "split-names")
    words = F.explode(F.coalesce("words", F.array("name"))).alias("word")
    hosts = names.join(split, "name", "left").select("host", words).groupBy("host").agg(F.collect_list(F.concat(F.lit("host "), number("word"))).alias("words"))
    hosts = materialize(hosts, spark, "host-words")
    in_path = F.transform(pieces("path"), lambda w: F.concat(F.lit("path "), F.when(w.rlike(r"^\p{N}"), F.lit("0")).otherwise(w)))
    all_words = F.concat(F.coalesce("words", F.array().cast("array<string>")), in_path)
    return urls.join(hosts, "host", "left").select("url", "rule", F.explode(all_words).alias("token"))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: dict[str, bool]) -> DataFrame:
    """Whether each distinct url of ``pages`` (url, html) is allowed.

    ``rules`` maps a short hand-made list of hosts with paths, like
    ``example.com/shop/``, to allow (true) or block (false); the longest that fits
    decides.  The other urls are judged by multinomial naive Bayes over the words
    of host and path, trained on every distinct url that a rule decides, with one
    added to each count.  Where the rules decide for one side only, or not at all,
    the others are allowed, as are those whose words speak for neither side.

    Returns url (null counts as empty), host, path, rule (null if none fits),
    score (natural log odds of block; null if a rule decides) and allowed.  Null
    html has no words; repeated urls have one row; other columns are not read.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = split_url(F.col("url"))
    urls = pages.select(url.alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    urls = materialize(urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules))), spark, "urls")
    counts = materialize(count_words(F.col("html"), pages), spark, "page-words")
    tokens = materialize(_tokens(spark, urls, counts), spark, "url-words")

    allowed = F.when(F.col("rule").isNotNull(), F.col("rule").isin([r for r, allow in rules.items() if allow]))
    n_allowed, n_blocked = urls.where("rule is not null").agg(F.count_if(allowed), F.count_if(~allowed)).first()
    by_word = tokens.where("rule is not null").groupBy("token").agg(F.count_if(allowed).alias("for"), F.count_if(~allowed).alias("against"))
    by_word = materialize(by_word, spark, "word-counts")
    words, for_, against = by_word.agg(F.count("*"), F.coalesce(F.sum("for"), F.lit(0)), F.coalesce(F.sum("against"), F.lit(0))).first()
    if n_allowed and n_blocked:
        prior, rest = math.log(n_blocked / n_allowed), math.log((for_ + words) / (against + words)) if words else 0.0
    else:
        prior, rest = 0.0, 0.0
        by_word = by_word.where("false")
    weights = materialize(by_word.select("token", (F.log((F.col("against") + 1) / (F.col("for") + 1)) + rest).alias("weight")), spark, "word-weights")
    # Rounded, so that the order of adding cannot turn a verdict.
    scores = tokens.where("rule is null").join(weights, "token").groupBy("url").agg(F.sum(F.round("weight", 9).cast("decimal(28,9)")).cast("double").alias("sum"))
    score = F.when(F.col("rule").isNull(), F.coalesce("sum", F.lit(0.0)) + prior)
    return urls.join(scores, "url", "left").select("url", "host", "path", "rule", score.alias("score"), F.coalesce(allowed, score <= 0).alias("allowed"))
