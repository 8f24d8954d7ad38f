"""End-to-end tests for the built-in report jobs on the sample tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rillet.llm import jobs, sql
from tests.helpers import CONCURRENT_SCENARIOS, assert_same_rows, run_sql
from tests.llm.test_simhash import compute_simhash
from tests.llm.test_suffix_dedup import remove_duplicate_substrings

pytestmark = pytest.mark.whole_jobs

REPORT_JOBS = (
    jobs.document_languages,
    jobs.toxicity_scores,
    jobs.token_digests,
    jobs.contaminated_documents,
    jobs.repeated_passages,
    jobs.near_duplicate_groups,
    jobs.exact_duplicate_groups,
    jobs.url_verdicts,
)


@pytest.fixture(scope="module")
def tables(sample_tables):
    return str(Path(sample_tables).with_name("sf0.01"))


def read_column_by_id(tables, table_name, column):
    table = pq.read_table(f"{tables}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(tables):
    return read_column_by_id(tables, "documents", "text")


@pytest.fixture(scope="module")
def reports(spark, tables):
    """Run all report jobs concurrently and return their futures, keyed by job."""
    with ThreadPoolExecutor(CONCURRENT_SCENARIOS) as pool:
        return {
            job: pool.submit(job, spark.newSession(), tables) for job in REPORT_JOBS
        }


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_url_verdicts(reports, tables):
    assert_same_rows(
        reports[jobs.url_verdicts].result(), run_sql(sql.URL_FILTER_RESULTS, tables)
    )


def test_exact_duplicate_groups(reports, tables):
    expected = run_sql(sql.EXACT_DUPLICATE_GROUPS, tables)
    assert_same_rows(reports[jobs.exact_duplicate_groups].result(), expected)


def test_near_duplicate_groups(reports, texts):
    rows = reports[jobs.near_duplicate_groups].result().collect()
    hashes = {doc_id: compute_simhash(text) for doc_id, text in texts.items()}
    assert {row.doc_id: row.fingerprint for row in rows} == {
        doc_id: f"{simhash:016x}" for doc_id, simhash in hashes.items()
    }
    for doc in rows:
        neighbors = [
            row
            for row in rows
            if (hashes[doc.doc_id] ^ hashes[row.doc_id]).bit_count() <= 4
        ]
        assert {row.component_id for row in neighbors} == {doc.component_id}
        assert len(neighbors) > 1 or doc.component_id == doc.doc_id


def test_repeated_passages(reports, texts):
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
        for doc_id, size, spans, deduped in remove_duplicate_substrings(
            list(texts.items()), 100
        )
    ]
    assert_same_rows(reports[jobs.repeated_passages].result(), expected)


def test_contaminated_documents(reports, tables, texts):
    items = read_column_by_id(tables, "benchmark", "text").values()
    verbatim = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = reports[jobs.contaminated_documents].result().collect()
    flagged = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(texts)
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.2 * len(verbatim)


def test_token_digests(reports, texts):
    actual = reports[jobs.token_digests].result().select("doc_id", "decoded_sha256")
    assert_same_rows(
        actual, [(doc_id, sha256(text.encode())) for doc_id, text in texts.items()]
    )


def test_toxicity_precision_and_recall_on_held_out_labels(reports, tables, texts):
    labels = read_column_by_id(tables, "labels", "toxic")
    rows = reports[jobs.toxicity_scores].result().collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in texts
    }
    holdout = [row for row in rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in holdout)
    assert true_positives >= 0.85 * sum(labels[row.doc_id] for row in holdout) > 0
    assert true_positives >= 0.95 * sum(row.predicted for row in holdout)


def test_language_detection_accuracy_on_held_out_documents(reports, tables):
    languages = read_column_by_id(tables, "documents", "lang")
    holdout = reports[jobs.document_languages].result().filter("held_out").collect()
    assert {zlib.crc32(b"%d" % row.doc_id) % 4 for row in holdout} == {2}
    assert sum(row.lang_pred == languages[row.doc_id] for row in holdout) >= 0.98 * len(
        holdout
    )
