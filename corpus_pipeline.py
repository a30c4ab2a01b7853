"""From raw documents to packed training sequences, stage by stage.

    from corpus_pipeline import run
    packed = run(spark, "/data/tables")

Each stage gets the documents that the one before kept, from a table written in
between, so a lost executor never sends the work back by more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import line_dedup, mixing, near_texts, packing, quality
from sessionlens.llm.scratch import stored
from sessionlens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, trained on the table ``labels``, finds more likely good than bad."""
    model = quality.train_on(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.quality_of(model, F.col("text")) >= 0.5)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that an earlier one already holds."""
    own = F.struct(*docs.columns).alias("own")
    kept = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", own))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[changed.get(name, F.col(f"own.`{name}`")).alias(name) for name in docs.columns])


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Rows that share an id count as one document there, so of those that also share
    their text one is left here. Only rows with a repeated id are compared for that.
    """
    copies = near_texts.link_texts(docs).where(~F.col("kept")).select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    once = left.join(repeated, "doc_id", "left_anti").select(docs.columns)
    again = left.join(repeated, "doc_id", "left_semi").select(docs.columns)
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them; those without words are left out."""
    taken = mixing.mix_sources(docs).where("taken > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    own = docs.select(F.struct(*docs.columns).alias("own"))
    repeated = own.join(taken, F.col("own.doc_id").eqNullSafe(F.col("doc_id")))
    return repeated.select("own", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("own.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where the documents' tokens go in sequences of 2048; TOKENIZER_DIR names the tokenizers' folder."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
