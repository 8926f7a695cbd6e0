"""Queries against SQL that states their expected result, run by DuckDB over the same tables."""

import os

import pytest

from dfelake.plans import acquisition, answers, documents
from helpers import duckdb_rows, spark_rows

FEEDBACK = ["answer_feedback"]
KNOWLEDGE = ["knowledge_base", "error_catalog", "refined_snapshots"]
HISTORY = ["answer_history"]
KEYS = ["key_requests", "fetched_keys"]

CASES = [
    (acquisition.scan_access_keys, acquisition.SCAN_ACCESS_KEYS_SQL, KEYS),
    (acquisition.read_ledger, acquisition.READ_LEDGER_SQL, KEYS),
    (acquisition.pending_keys, acquisition.PENDING_KEYS_SQL, KEYS),
    (acquisition.assign_batches, acquisition.ASSIGN_BATCHES_SQL, KEYS),
    (acquisition.malformed_access_keys, acquisition.MALFORMED_ACCESS_KEYS_SQL, KEYS),
    (documents.processing_month, documents.PROCESSING_MONTH_SQL, ["fiscal_documents"]),
    (answers.actionable_feedback, answers.ACTIONABLE_FEEDBACK_SQL, FEEDBACK),
    (answers.consolidated_errors, answers.CONSOLIDATED_ERRORS_SQL, FEEDBACK),
    (answers.consolidated_answers, answers.CONSOLIDATED_ANSWERS_SQL, FEEDBACK),
    (answers.feedback_to_refine, answers.FEEDBACK_TO_REFINE_SQL, FEEDBACK),
    (answers.feedback_recency, answers.FEEDBACK_RECENCY_SQL, FEEDBACK),
    (answers.feedback_stats, answers.FEEDBACK_STATS_SQL, FEEDBACK),
    (answers.daily_feedback_usefulness, answers.DAILY_FEEDBACK_USEFULNESS_SQL, FEEDBACK),
    (answers.user_feedback_activity, answers.USER_FEEDBACK_ACTIVITY_SQL, FEEDBACK),
    (answers.scan_knowledge, answers.SCAN_KNOWLEDGE_SQL, KNOWLEDGE),
    (answers.scan_latest_snapshot, answers.SCAN_LATEST_SNAPSHOT_SQL, KNOWLEDGE),
    (answers.last_answer_per_error, answers.LAST_ANSWER_PER_ERROR_SQL, KNOWLEDGE),
    (answers.knowledge_base_conflicts, answers.KNOWLEDGE_BASE_CONFLICTS_SQL, KNOWLEDGE),
    (answers.answer_fingerprint, answers.ANSWER_FINGERPRINT_SQL, HISTORY),
    (answers.answer_stats, answers.ANSWER_STATS_SQL, HISTORY),
    (answers.duplicate_history_loads, answers.DUPLICATE_HISTORY_LOADS_SQL, HISTORY),
    (answers.append_history, answers.APPEND_HISTORY_SQL, HISTORY),
    (answers.current_answers, answers.CURRENT_ANSWERS_SQL, HISTORY),
    (answers.usefulness_by_answer_source, answers.USEFULNESS_BY_ANSWER_SOURCE_SQL, FEEDBACK + HISTORY),
    (answers.answer_changes, answers.ANSWER_CHANGES_SQL, HISTORY),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("query, sql, tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql, tables):
    df = query(spark, folder)
    cols, expected = duckdb_rows(sql, folder, tables)
    assert df.columns == cols
    assert spark_rows(df) == expected
