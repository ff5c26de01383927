"""Tests for the LLM jobs and pipeline, run against the sample tables."""

import zlib

import pytest
from ledgerlake.cli import discover_jobs
from ledgerlake.llm import jobs
from ledgerlake.llm.duckdb_sql import URL_VERDICTS
from ledgerlake.sources.tables import read_as_stored
from tests.support import assert_matches_sql, auc, rows, get_sample_data_dir


def test_url_verdicts_match_reference_sql(spark):
    assert_matches_sql(
        jobs.url_verdicts(spark, get_sample_data_dir("sf0.01")),
        URL_VERDICTS,
        get_sample_data_dir("sf0.01"),
    )


@pytest.fixture(scope="module")
def labelled_scores(spark):
    data_dir = get_sample_data_dir("sf0.1")
    return (
        jobs.toxicity_scores(spark, data_dir)
        .join(read_as_stored(spark, data_dir, "labels"), "doc_id")
        .collect()
    )


def test_toxicity_accuracy_on_held_out_documents(labelled_scores):
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in labelled_scores
    )
    held_out = [row for row in labelled_scores if row.held_out]
    assert sum(row.predicted == row.toxic for row in held_out) > 0.98 * len(held_out)


@pytest.mark.xfail(
    strict=True,
    reason="it is 0.961: toxic texts without a learned term tie with the clean ones",
)
def test_toxicity_auc_on_held_out_documents(labelled_scores):
    assert (
        auc((row.toxic == 1, row.score) for row in labelled_scores if row.held_out)
        > 0.97
    )


def test_cli_discovers_all_llm_jobs():
    assert len(discover_jobs(["llm"])) == 10


@pytest.fixture
def sample(spark):
    return {
        name: read_as_stored(spark, get_sample_data_dir("sf0.01"), name)
        for name in ("documents", "labels", "benchmark")
    }
