"""Clean a corpus and pack it for training, stage by stage.

Each stage takes (spark, docs, folder), where docs is what the stage before it
kept and folder holds the labels and the benchmark.  run() applies the stages
to the documents table and keeps every stage's rows as Parquet below the shared
checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from fiscalspark.llm.common import held_out, stored
from fiscalspark.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose nearest labelled examples are not toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    index = toxicity.fit_index(docs, labels.filter(~held_out("doc_id", 0)))
    return toxicity.scored(docs, index).filter("score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that a later document repeats; n_chars follows the text."""
    found = line_dedup.drop_repeated_lines(docs)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    return found.select(*[new.get(f.name, F.col(f"row.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies one row: that with the smallest id, or any of those without an id if none has one."""
    # Ids can repeat or be missing, so rows are told apart by a key that is written with them.
    keyed = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")), "keyed")
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "key")
    groups = near_duplicates.near_duplicate_groups(keyed.select(order.alias("doc_id"), "row.text"))
    copies = stored(groups.filter("doc_id.key <> group_id.key").select("doc_id.key"), "copies")
    return keyed.join(copies, "key", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    passages = decontamination.fit_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select(F.struct("*").alias("row"), decontamination.leaks(passages).alias("leaks")).filter(F.size("leaks") == 0).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's tokens (ids) with their place in training sequences of 1024."""
    pieces = packing.tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.packed(pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed corpus made from the documents table in folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
