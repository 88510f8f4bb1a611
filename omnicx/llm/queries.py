"""The corpus operators applied to a folder of Parquet tables; each takes (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicx.llm import (
    chunk_dedup, contamination, lexical_search, line_dedup, minhash, packing, personal_data, quality_grades, quality_rules, url_templates,
    vector_dedup, warc, whitening,
)
from omnicx.sources.loader import source_path


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, name))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by host rules and path templates.

    The path of a page ends in the number of the document made from it, so the
    documents' labels mark pages: junk and abusive ones count as bad.
    """
    pages = _table(spark, source_dir, "pages")
    labels = _table(spark, source_dir, "labels").select("doc_id", F.expr("int(quality = 0 or toxic = 1)").alias("bad"))
    number = F.expr("try_cast(regexp_extract(url, '://[^?#]*/([0-9]{1,18})[^/0-9?#]*/?([?#]|$)', 1) as bigint)")
    marks = pages.select("page_id", number.alias("doc_id")).join(labels, "doc_id").select("page_id", "bad")
    return url_templates.judge_urls(pages, marks)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data and the words that reveal it, as one list of spans per document."""
    found = personal_data.find_personal_data(_table(spark, source_dir, "documents"))
    listed = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.withColumn("spans", listed).drop("found")


def document_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to train on."""
    return quality_grades.grade_documents(_table(spark, source_dir, "documents"), quality_grades.graded(_table(spark, source_dir, "labels")))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by 85 % equal three-word shingles, one of each component kept."""
    return minhash.near_duplicates(_table(spark, source_dir, "documents"), shingle_words=3, percent=85)


def passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return chunk_dedup.remove_repeated_passages(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.pack(_table(spark, source_dir, "documents"), packing.tokenizer_file(), with_ids=False)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages written to web archives with repeats as revisits, as read back from the archives."""
    return warc.archive_round_trip(_table(spark, source_dir, "pages"))


def lines_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that came earlier, exactly or with one word edited."""
    return line_dedup.remove_repeated_lines(_table(spark, source_dir, "documents")).select("doc_id", "text", "removed_lines")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape counts of every document, and whether rules and classifier keep it."""
    return quality_rules.judge_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = contamination.find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.withColumn("n_items", F.size("items").cast("long")).drop("items", "spans")


def vector_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.95 or more, one of each component kept."""
    return vector_dedup.near_duplicate_vectors(_table(spark, source_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 32 strongest components of every embedding, with unit variance and no correlation."""
    return whitening.whiten(_table(spark, source_dir, "embeddings"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return lexical_search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
