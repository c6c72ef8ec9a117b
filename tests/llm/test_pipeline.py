"""Tests for the pipeline and shared corpus query behavior. Insults and secrets are synthetic."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from gridhouse.llm import queries
from gridhouse.llm.corpus import checkpoint, read_table
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)


def test_each_stage_takes_effect_and_preserves_schema(spark, tmp_path):
    texts = [generate_text(n, 60) + " grubwit" * 2 * (n % 8 == 0) for n in range(160)]
    rows = (
        make_document_rows(
            [*texts, texts[1], f"{generate_text(500, 60)} password=madeup123"]
        )
        + make_edge_case_rows()
    )
    corpus_dir = write_corpus(
        spark, tmp_path, rows, [(n, 1, int(n % 8 == 0)) for n in range(120)]
    )
    docs_df = read_table(spark, corpus_dir, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_table(spark, corpus_dir, "documents").dtypes
        docs_df = checkpoint(stage(spark, docs_df, corpus_dir))
        outputs.append(docs_df.collect())
    *_, redacted, mixed, packed = outputs
    id_counts = [Counter(row[0] for row in output) for output in (rows, *outputs)]

    assert id_counts[0] - id_counts[1] == Counter(range(0, 160, 8))
    assert id_counts[1] - id_counts[2] == Counter([160, 9001, 9002, 9100, None])
    assert id_counts[2] == id_counts[3]
    (masked,) = set(redacted) - set(outputs[1])
    assert (
        masked.text == f"{generate_text(500, 60)} [SECRET]"
        and masked.n_chars == len(masked.text)
    )
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2
    assert Counter(row.doc_id for row in packed if row.piece == 0) == id_counts[4]
    assert Counter(corpus_pipeline.run(spark, corpus_dir).collect()) == Counter(packed)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), [])


@pytest.mark.parametrize(
    "query",
    [
        queries.mix_sources,
        queries.scan_secrets,
        queries.pack_documents,
        queries.filter_quality,
        queries.score_language,
        queries.tag_toxicity,
        queries.simhash_groups,
        queries.dedup_passages,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_chat_formatting_and_secret_scans_use_no_python_udfs(spark, sample_dir):
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    docs_df = read_table(spark, sample_dir, "documents")
    with patch.object(DataFrameWriter, "parquet", record_and_write):
        captured_dfs.append(corpus_pipeline.redact_secrets(spark, docs_df, sample_dir))
    captured_dfs.append(
        queries.chat_digests(read_table(spark, sample_dir, "conversations"))
    )
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )
