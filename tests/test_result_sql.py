"""Every job with a plain-SQL statement of its result matches it exactly."""

from __future__ import annotations

import os

import pytest

from lexcat import jobs
from lexcat.operators import captures, cleanse, fetch, history, ledger, reports
from lexcat.plans import consolidate

from .oracle import assert_same

CASES = {
    "chunk_scan": (jobs.chunk_scan, consolidate.CHUNK_SCAN_SQL),
    "keep_last": (jobs.keep_last, consolidate.KEEP_LAST_SQL),
    "best_record": (jobs.best_record, consolidate.BEST_RECORD_SQL),
    "serial_ids": (jobs.serial_ids, consolidate.SERIAL_IDS_SQL),
    "normalize_dates": (jobs.normalize_dates, cleanse.NORMALIZE_DATES_SQL),
    "match_keys": (jobs.match_keys, cleanse.MATCH_KEYS_SQL),
    "completeness_score": (jobs.completeness_score, cleanse.COMPLETENESS_SCORE_SQL),
    "revision_history": (jobs.revision_history, history.REVISION_HISTORY_SQL),
    "status_transitions": (jobs.status_transitions, history.STATUS_TRANSITIONS_SQL),
    "consolidate_laws": (jobs.consolidate_laws, consolidate.CONSOLIDATE_LAWS_SQL),
    "consolidate_relations": (jobs.consolidate_relations, consolidate.CONSOLIDATE_RELATIONS_SQL),
    "consolidate_downloads": (jobs.consolidate_downloads, consolidate.CONSOLIDATE_DOWNLOADS_SQL),
    "consolidate_directives": (jobs.consolidate_directives, consolidate.CONSOLIDATE_DIRECTIVES_SQL),
    "combine_info": (jobs.combine_info, consolidate.COMBINE_INFO_SQL),
    "combine_relations": (jobs.combine_relations, consolidate.COMBINE_RELATIONS_SQL),
    "combine_downloads": (jobs.combine_downloads, consolidate.COMBINE_DOWNLOADS_SQL),
    "attempt_outcomes": (jobs.attempt_outcomes, fetch.ATTEMPT_OUTCOMES_SQL),
    "fetch_daily_outcomes": (jobs.fetch_daily_outcomes, fetch.FETCH_DAILY_OUTCOMES_SQL),
    "failure_ledger": (jobs.failure_ledger, ledger.FAILURE_LEDGER_SQL),
    "failure_report": (jobs.failure_report, ledger.FAILURE_REPORT_SQL),
    "region_list": (jobs.region_list, reports.REGION_LIST_SQL),
    "latest_captures": (jobs.latest_captures, captures.LATEST_CAPTURES_SQL),
    "quarantine_captures": (jobs.quarantine_captures, captures.QUARANTINE_CAPTURES_SQL),
    "duplicate_captures": (jobs.duplicate_captures, captures.DUPLICATE_CAPTURES_SQL),
    "dangling_relations": (jobs.dangling_relations, reports.DANGLING_RELATIONS_SQL),
    "orphan_downloads": (jobs.orphan_downloads, reports.ORPHAN_DOWNLOADS_SQL),
    "code_title_conflicts": (jobs.code_title_conflicts, reports.CODE_TITLE_CONFLICTS_SQL),
    "relation_type_counts": (jobs.relation_type_counts, reports.RELATION_TYPE_COUNTS_SQL),
    "issuer_year_counts": (jobs.issuer_year_counts, reports.ISSUER_YEAR_COUNTS_SQL),
    "effective_lag_stats": (jobs.effective_lag_stats, reports.EFFECTIVE_LAG_STATS_SQL),
    "attachment_format_mix": (jobs.attachment_format_mix, reports.ATTACHMENT_FORMAT_MIX_SQL),
    "stale_documents": (jobs.stale_documents, reports.STALE_DOCUMENTS_SQL),
    "attachment_coverage": (jobs.attachment_coverage, reports.ATTACHMENT_COVERAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, data_dir, name):
    job, sql = CASES[name]
    tables = os.path.join(data_dir, "sf0.01")
    assert_same(job(spark, tables), sql, tables)
