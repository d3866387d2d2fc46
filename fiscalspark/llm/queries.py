"""Jobs over the tables of one folder: each takes a session and the folder that
holds documents, labels, pages and benchmark as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark.llm import (decontamination, exact_duplicates, hidden_markov, line_dedup, near_duplicates, packing, secrets, site_quality, toxicity, warc,
                             weak_rules, whitening)
from fiscalspark.llm.common import held_out
from fiscalspark.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of 20 or more characters that three or more documents share stay in the last one only."""
    found = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token sequences of at most 1024, in as few as possible."""
    pieces = packing.tokenized_pieces(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(digests)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples; a fifth of the ids is held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    index = toxicity.fit_index(docs, labels.filter(~held_out("doc_id", 0)))
    found = toxicity.scored(docs.select("doc_id", "text"), index)
    return found.select("row.doc_id", held_out("row.doc_id", 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_neighbours")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, and whether one source alone holds them."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < secrets.KINDS.index("opaque"))
    kept = F.filter("secrets", lambda s: (s["kind"] < secrets.KINDS.index("opaque")) | s["live"])
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(secrets.span_list(base).cast("binary"), 256).alias("base_sha256"), secrets.span_list(kept).alias("spans"),
                        F.size(F.filter("secrets", lambda s: s["live"])).alias("n_live"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a hidden Markov model of four fifths of them."""
    return hidden_markov.scored(_table(spark, folder, "documents"), held_out("doc_id", 1))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and how much of it they hold."""
    docs = _table(spark, folder, "documents")
    passages = decontamination.fit_passages(docs, _table(spark, folder, "benchmark"))
    ids = F.array(*map(F.lit, passages.ids)) if passages.ids else F.array(F.lit(None).cast("long"))
    found = docs.select("doc_id", F.explode(decontamination.leaks(passages)).alias("leak"))
    return found.select("doc_id", F.get(ids, F.col("leak.item")).alias("item_id"), "leak.overlap")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether rules that vote find it good."""
    found = weak_rules.quality(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")


def score_site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text, source and language; a fifth of the ids is held out."""
    labels = _table(spark, folder, "labels").filter(~held_out("doc_id", 0))
    found = site_quality.scored(_table(spark, folder, "documents"), labels)
    return found.select("doc_id", held_out("doc_id", 0).alias("held_out"), "text_score", "path_score", "score", (F.col("score") >= 0.5).alias("kept"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and list their records.

    The digest of a response is taken from the payload that was read; a revisit has that of its header.
    """
    pages = _table(spark, folder, "pages")
    path = f"{new_work_dir(spark, 'archives')}/warc"
    warc.write_warc(pages, path)
    kind = pages.schema["page_id"].dataType
    again = F.col("record_type") == "revisit"
    return warc.read_warc(spark, path).select(
        F.col("record_id").cast(kind).alias("page_id"), F.when(again, F.col("payload_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(again, F.col("payload_digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"), "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def drop_equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    found = exact_duplicates.equal_texts(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first eight principal components.  A deviation beyond 64 bits is null."""
    found = whitening.whitened(_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
