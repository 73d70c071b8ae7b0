"""A corpus pipeline: from raw documents to sampled training pieces.

Each stage takes (spark, docs, folder), where `docs` has the columns of the
documents table and `folder` holds the corpus tables, and returns what it keeps.
`run` applies the stages to the folder's documents.  Every stage's result is
written and read back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payforge.llm.corpus import read_table
from payforge.llm.near_duplicates import without_duplicates
from payforge.llm.piece_sampling import with_pieces
from payforge.llm.quality_rules import judge, rules_for
from payforge.llm.repeated_text import remove_repeats
from payforge.llm.source_mix import mix
from payforge.operators.joins import materialize


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base limits and the rules learned from the folder's labels."""
    return judge(docs, rules_for(docs, read_table(spark, folder, "labels"))).filter("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of sources, with documents repeated as often as they are taken."""
    return mix(docs)


def to_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with sampled piece ids."""
    return with_pieces(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeats),
    ("source mix", mix_sources),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
