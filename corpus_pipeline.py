"""From raw documents to a training corpus: good documents, each text once, no benchmark items, mixed languages.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecraft.llm import decontaminate, mixing, quality, simhash
from tablecraft.llm.frames import stored, table


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of low quality or with abuse go."""
    return quality.keep_good_documents(docs, table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat or paraphrase a benchmark item go."""
    return decontaminate.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document gets its rate and copies in a corpus with the target share of each language."""
    return mixing.mixed_corpus(docs, table(spark, tables_dir, "labels"))


STAGES = [
    ("quality classifier", select_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("mixing to target weights", mix_languages),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
