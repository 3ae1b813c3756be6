"""From raw documents to token ids: quality rules, line and document deduplication, mixing, encoding.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes
each result as Parquet in the shared folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import bpe, lines, minhash, mixing, quality
from ledgerspark.llm.durable import stored
from ledgerspark.llm.queries import word_vocabulary


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.kept_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that stand on many sites, their length counted anew."""
    own = {c: f"{c} of the documents" for c in ("n_lines", "n_removed") if c in docs.columns}
    cut = lines.without_boilerplate(docs.withColumnsRenamed(own)).drop("n_lines", "n_removed")
    cut = cut.withColumnsRenamed({renamed: c for c, renamed in own.items()})
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return minhash.first_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the source weights take it."""
    return mixing.mixed_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with packed token ids and the text that these decode to."""
    return bpe.round_trip(docs, word_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages one after the other over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
