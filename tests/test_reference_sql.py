"""Jobs whose result SQL can state, checked against their reference SQL run
by DuckDB over the same tables, on a small data set and on the set of odd
rows (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from cardspark.plans import extract_jobs, history, profiles, reports
from cardspark.streaming import queries as streams
from tests.conftest import duck, row_bag

CASES = {
    "scan_table": (extract_jobs.scan_table, extract_jobs.SCAN_TABLE_SQL),
    "key_counts": (extract_jobs.key_counts, extract_jobs.KEY_COUNTS_SQL),
    "duplicate_keys": (extract_jobs.duplicate_keys, extract_jobs.DUPLICATE_KEYS_SQL),
    "table_dimensions": (extract_jobs.table_dimensions, extract_jobs.TABLE_DIMENSIONS_SQL),
    "duplicate_audit": (extract_jobs.duplicate_audit, extract_jobs.DUPLICATE_AUDIT_SQL),
    "structure_lookup": (extract_jobs.structure_lookup, extract_jobs.STRUCTURE_LOOKUP_SQL),
    "province_lookup": (extract_jobs.province_lookup, extract_jobs.PROVINCE_LOOKUP_SQL),
    "join_structure": (extract_jobs.join_structure, extract_jobs.JOIN_STRUCTURE_SQL),
    "join_province": (extract_jobs.join_province, extract_jobs.JOIN_PROVINCE_SQL),
    "recode_province": (extract_jobs.recode_province_job, extract_jobs.RECODE_PROVINCE_SQL),
    "decode_dwelling_type": (extract_jobs.decode_dwelling_type, extract_jobs.DECODE_DWELLING_TYPE_SQL),
    "decode_workflow_status": (extract_jobs.decode_workflow_status, extract_jobs.DECODE_WORKFLOW_STATUS_SQL),
    "card_entry_slice": (extract_jobs.card_entry_slice, extract_jobs.CARD_ENTRY_SLICE_SQL),
    "orphan_structure_cards": (profiles.orphan_structure_cards, profiles.ORPHAN_STRUCTURE_CARDS_SQL),
    "orphan_province_ids": (profiles.orphan_province_ids, profiles.ORPHAN_PROVINCE_IDS_SQL),
    "exact_repeat_rows": (profiles.exact_repeat_rows, profiles.EXACT_REPEAT_ROWS_SQL),
    "card_version_history": (profiles.card_version_history, profiles.CARD_VERSION_HISTORY_SQL),
    "status_regressions": (profiles.status_regressions, profiles.STATUS_REGRESSIONS_SQL),
    "late_load_report": (profiles.late_load_report, profiles.LATE_LOAD_REPORT_SQL),
    "duplicate_card_rows": (profiles.duplicate_card_rows, profiles.DUPLICATE_CARD_ROWS_SQL),
    "structure_survey_coverage": (profiles.structure_survey_coverage, profiles.STRUCTURE_SURVEY_COVERAGE_SQL),
    "card_current_state": (streams.card_current_state, streams.CARD_CURRENT_STATE_SQL),
    "stream_current_state": (streams.stream_current_state, streams.CARD_CURRENT_STATE_SQL),
    "card_history": (history.card_history, history.CARD_HISTORY_SQL),
    "collection_progress": (history.collection_progress, history.COLLECTION_PROGRESS_SQL),
    "cards_by_year_province": (reports.cards_by_year_province, reports.CARDS_BY_YEAR_PROVINCE_SQL),
    "units_by_dwelling_type": (reports.units_by_dwelling_type, reports.UNITS_BY_DWELLING_TYPE_SQL),
    "vacancy_rate_by_province_bedroom": (
        reports.vacancy_rate_by_province_bedroom,
        reports.VACANCY_RATE_BY_PROVINCE_BEDROOM_SQL,
    ),
    "average_rent_by_province_bedroom": (
        reports.average_rent_by_province_bedroom,
        reports.AVERAGE_RENT_BY_PROVINCE_BEDROOM_SQL,
    ),
    "response_status_summary": (reports.response_status_summary, reports.RESPONSE_STATUS_SUMMARY_SQL),
    "enumerator_workload": (reports.enumerator_workload, reports.ENUMERATOR_WORKLOAD_SQL),
    "new_household_rate": (reports.new_household_rate, reports.NEW_HOUSEHOLD_RATE_SQL),
    "province_year_pivot": (reports.province_year_pivot, reports.PROVINCE_YEAR_PIVOT_SQL),
    "units_change_by_province": (reports.units_change_by_province, reports.UNITS_CHANGE_BY_PROVINCE_SQL),
    "vacancy_rate_trend": (reports.vacancy_rate_trend, reports.VACANCY_RATE_TREND_SQL),
    "rent_change_by_structure": (reports.rent_change_by_structure, reports.RENT_CHANGE_BY_STRUCTURE_SQL),
    "structure_condition_change": (reports.structure_condition_change, reports.STRUCTURE_CONDITION_CHANGE_SQL),
    "units_carry_forward": (reports.units_carry_forward, reports.UNITS_CARRY_FORWARD_SQL),
    "same_structure_rent_change": (reports.same_structure_rent_change, reports.SAME_STRUCTURE_RENT_CHANGE_SQL),
}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_root, data_set, name):
    job, sql = CASES[name]
    folder = f"{data_root}/{data_set}"
    got = job(spark, folder)
    want = duck(folder).execute(sql)
    assert got.columns == [d[0] for d in want.description]
    assert row_bag(got.collect()) == row_bag(want.fetchall())
