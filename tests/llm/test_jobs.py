"""The corpus jobs and the pipeline over whole folders of tables."""

import os

import pytest

import corpus_pipeline
from offerloom.llm import queries

OUTPUT = {
    "near_duplicate_documents": ("documents", ["doc_id", "class_id", "kept"]),
    "token_index": ("documents", ["doc_id", "start", "n_tokens", "ids_crc32"]),
    "source_mixture": ("documents", ["doc_id", "size", "source_size", "target", "taken"]),
    "document_languages": ("documents", ["doc_id", "held_out", "lang_pred", "score"]),
    "document_quality": ("documents", ["doc_id", "expected_grade", "p_highest", "kept"]),
    "page_texts": ("pages", ["page_id", "url", "text", "n_chars"]),
    "page_archive": ("pages", ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]),
    "benchmark_contamination": ("documents", ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]),
    "near_duplicate_embeddings": ("embeddings", ["vec_id", "n_links", "component_id", "kept"]),
    "document_tokens": ("documents", ["doc_id", "n_bytes", "n_tokens", "over_limit"]),
    "repeated_lines": ("documents", ["doc_id", "n_lines", "n_dropped", "kept_sha256"]),
}


@pytest.mark.parametrize("name", OUTPUT)
def test_job_returns_one_row_for_each_input_row(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table, columns = OUTPUT[name]
    found = getattr(queries, name)(spark, folder)
    assert found.columns[: len(columns)] == columns
    assert found.count() == spark.read.parquet(f"{folder}/{table}.parquet").count()


def test_searches_find_ten_documents_for_each_item(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = queries.benchmark_search(spark, folder).toPandas()
    assert list(found.columns) == ["item_id", "rank", "doc_id", "score"]
    assert (found.groupby("item_id").size() == 10).all() and found.item_id.nunique() == spark.read.parquet(f"{folder}/benchmark.parquet").count()


@pytest.fixture(scope="module")
def folder(spark, documents, prose, tmp_path_factory):
    """Made-up tables: clean texts, shouting ones, copies, a benchmark passage and odd rows."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, prose(k, 80)) for k in range(200)]
    rows += [(200 + k, " ".join(f"{w.upper()}!!" for w in prose(500 + k, 80).split())) for k in range(100)]
    rows += [(300 + k, rows[k][1]) for k in range(10)] + [(400, f"{prose(700, 40)} {prose(900, 12)} {prose(701, 40)}")]
    rows += [(401, None), (402, ""), (None, prose(702, 60)), (403, prose(703, 40_000))]
    documents(rows).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k < 200), 0) for k in range(0, 300, 2)] + [(1, None, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 12)), (None, "x"), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        left[name] = ids(kept)
        docs = kept
    clean = set(range(200))
    assert clean <= left["quality classifier"] and not left["quality classifier"] & set(range(200, 300))
    assert clean <= left["near-duplicates"] and not left["near-duplicates"] & set(range(300, 310))
    assert left["near-duplicates"] - left["benchmark decontamination"] == {400}


def test_pipeline_runs_to_the_end_and_over_empty_tables(spark, folder, tmp_path):
    index = corpus_pipeline.run(spark, folder)
    assert index.count() > 0 and "start" in index.columns
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
