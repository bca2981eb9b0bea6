"""The jobs of this package over a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

import os
import struct
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.llm import (
    decontaminate,
    embedding_duplicates,
    language,
    line_duplicates,
    main_text,
    near_duplicates,
    quality,
    ranked_search,
    source_mix,
    token_counts,
    token_files,
    warc,
)
from offerloom.llm.storage import new_folder

#: Follows each document in token files.
END_ID = 1
#: Tokens that a model reads at once.
TOKEN_LIMIT = 512


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest id of its class of near-duplicates."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def tokenizer_json(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Contents of a tokenizer's file; tasks get them from here and need no file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of each document are, with their number and checksum as read back."""
    docs = _table(spark, folder, "documents")
    index = token_files.write_tokens(docs, new_folder(spark, "tokens"), tokenizer_json(), END_ID)
    read = token_files.read_tokens(index, lambda ids: (len(ids) // 4, zlib.crc32(ids), struct.unpack_from("<I", ids, len(ids) - 4)[0]), "n_tokens long, ids_crc32 long, last_id long")
    return read.select("doc_id", "start", "n_tokens", "ids_crc32", "last_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = source_mix.copies_to_take(_table(spark, folder, "documents"))
    return docs.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; one in five is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = language.fit_languages(docs, ~held_out)
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Grades from the labelled documents: 0 poor, 1 readable but toxic, 2 good."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    labels = _table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return quality.fit_quality(_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document, and whether it is more likely good than not."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    graded = quality.grade_documents(docs, quality_model(spark, folder))
    return graded.select("doc_id", "expected_grade", "p_highest", (F.col("p_highest") >= 0.5).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    pages = main_text.extract_main_text(_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive of all pages, as read back from its files."""
    index = warc.write_archives(_table(spark, folder, "pages"), new_folder(spark, "warc"), date="2019-06-29T00:00:00Z")
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of links and the smallest vector it is connected to."""
    linked = embedding_duplicates.embedding_links(_table(spark, folder, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how much of it they cover."""
    found = decontaminate.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that documents share."""
    left = line_duplicates.drop_repeated_lines(_table(spark, folder, "documents"))
    return left.select(
        "doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"), F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranked_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether they exceed what a model reads at once."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = token_counts.count_tokens(docs, tokenizer_json(name="byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
