"""The operators applied to the whole tables of a data folder; each takes (spark, folder)."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import bpe, fluency, language, lines, minhash, mixing, phrases, quality, repeats, token_files, vectors
from ledgerspark.llm.durable import new_folder, stored

END_OF_DOCUMENT = 2  # the token id written after each document
MIN_RECALL = 0.98  # of the links between embeddings, below which the result comes with a warning


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_vocabulary() -> str:
    """The vocabulary with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.digests(_documents(spark, folder), word_vocabulary())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.scores(_documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return minhash.near_duplicates(_documents(spark, folder))


def cross_site_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand on many sites."""
    return lines.without_boilerplate(_documents(spark, folder)).select("doc_id", "n_lines", "n_removed", "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of every document."""
    return mixing.mix(_documents(spark, folder))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate component of every embedding.

    If an audit misses too many links, the search is repeated over more shards, and at last a warning tells.
    """
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    for wider in (1, 2, 4):
        found = stored(vectors.near_duplicates(embeddings, wider * vectors.SHARDS_EACH), "near-vectors")
        recall = vectors.audited_recall(embeddings, found)
        if recall >= MIN_RECALL:
            return found
    warnings.warn(f"only {recall:.1%} of the audited links between embeddings were found")
    return found


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as counts and a digest."""
    return repeats.without_repeats(_documents(spark, folder)).drop("kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify(_documents(spark, folder))


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stupid-backoff score of every document."""
    return fluency.scores(_documents(spark, folder))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the binary files written for them."""
    files = new_folder(spark, "token-files")
    token_files.write_tokens(_documents(spark, folder), word_vocabulary(), files, END_OF_DOCUMENT, word_by_word=True)
    return token_files.read_tokens(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest word collocations of each language."""
    return phrases.collocations(_documents(spark, folder))
