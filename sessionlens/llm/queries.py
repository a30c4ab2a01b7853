"""The corpus jobs over a folder of Parquet tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import (
    exact_copies,
    language,
    line_dedup,
    manifest,
    mixing,
    near_texts,
    near_vectors,
    packing,
    personal_data,
    quality,
    token_counts,
    url_filter,
    whitening,
)
from sessionlens.llm.samples import id_fold
from sessionlens.sources.tables import read_table

#: Sections of the sample sites to take or leave; the longest fitting rule decides.
SITE_RULES = (
    url_filter.UrlRule("allow", "com"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
)


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight 1, 2, 3 takes."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the site rules allow or block."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), SITE_RULES)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, apart from their white space."""
    return exact_copies.find_copies(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048.

    ``tokenizers`` is the folder with ``byte_bpe_50k.json``; by default the
    environment variable TOKENIZER_DIR names it.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, folder, "documents"), file)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of those that name theirs."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", id_fold(F.col("doc_id"), 5) == 0)
    model = language.train_on(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.language_of(model, F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings of the same label are near-duplicates of each other."""
    return near_vectors.link_vectors(read_table(spark, folder, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document an earlier document already holds, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    model = quality.train_on(docs, labels.where(id_fold(F.col("doc_id"), 3) != 1))
    scored = docs.select(
        "doc_id",
        (id_fold(F.col("doc_id"), 3) == 1).alias("held_out"),
        quality.quality_of(model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near-duplicates of each other, by their runs of five words."""
    return near_texts.link_texts(read_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of the plain kinds."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    base = F.filter("found", lambda span: span["kind"].isin(*personal_data.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """How many tokens every document has, and which have more than ``limit``.

    ``tokenizers`` is the folder with ``byte_bpe_50k.json``; by default the
    environment variable TOKENIZER_DIR names it.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = read_table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count(spark, F.col("text"), file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest components of every embedding, uncorrelated and of unit variance.

    A deviation that needs more than 64 bits, as with many millions of vectors, is null.
    """
    whitened = whitening.whiten(read_table(spark, folder, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every document can be proven to belong to the table, by a Merkle manifest.

    To show that changes are found, one document in seven is checked as if it had one
    character more than it has; these aren't verified, unless their length is unknown.
    """
    docs = read_table(spark, folder, "documents")
    fields = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    leaf = manifest.digest(*fields.values())
    longer = manifest.digest(*(fields | {"n_chars": F.col("n_chars").cast("decimal(20,0)") + 1}).values())
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(changed, longer).alias("changed"))
    built = manifest.build(leaves, F.col("leaf"), "lang", "doc_id")
    root = F.lit(built.root)
    given = F.coalesce("own.changed", "leaf")
    proven = manifest.prove(built).select(
        "own.doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        manifest.folded(given, F.col("path")).alias("folded_root"),
    )
    return proven.withColumn("verified", F.col("folded_root") == root)
