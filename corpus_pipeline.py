"""From raw documents to token files, as a chain of tables.

Each stage takes the documents that the stage before kept, decides for all of
them, and returns those that stay with their columns unchanged; the last one
writes the token files and returns their index.  ``run`` writes every stage's
result to the session's shared checkpoint folder and continues from there, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.llm import decontaminate, near_duplicates, quality, queries, source_mix, token_files
from offerloom.llm.storage import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely of the highest grade than not."""
    return quality.good_documents(docs, queries.quality_model(spark, sf_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out until sources have their target weights."""
    return source_mix.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The index of the token files that hold all remaining documents."""
    return token_files.write_tokens(docs, new_folder(spark, "tokens"), queries.tokenizer_json(), queries.END_ID)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", keep_clean),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the index of the token files."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
