"""Every query with reference SQL returns exactly the rows the SQL states,
on the small tables and on the odd ones (nulls, repeated lines, repeated keys)."""

from __future__ import annotations

import os
import uuid

import pytest

from tillmatch import jobs
from tillmatch.plans.reference_sql import available, reference_sql

from helpers import differences, duck

# Reference SQL that states the manifest a report job returns.
JOB_OF_SQL = {
    "ledger_report_manifest": jobs.write_ledger_report,
    "tender_report_manifest": jobs.write_tender_report,
}
# Jobs whose result is another query's, computed another way.
SAME_RESULT = {
    "platform_totals_stream": "daily_platform_totals",
    "ledger_summary_incremental": "ledger_summary",
    "tender_summary_incremental": "tender_summary",
    "pos_tickets_incremental_load": "canonical_pos_orders",
    "write_csv_roundtrip": "canonical_tenders",
    "collect_store_workbooks": "ledger_summary",
}

CASES = [(name, JOB_OF_SQL.get(name) or getattr(jobs, name), name) for name in available()]
CASES += [(job, getattr(jobs, job), sql) for job, sql in SAME_RESULT.items()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job_name,job,sql_name", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, tmp_path, folder, job_name, job, sql_name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    con = duck(data_dir)
    diff = differences(con, job(spark, data_dir), reference_sql(sql_name), str(tmp_path / uuid.uuid4().hex))
    assert diff["columns"] is None, diff["columns"]
    assert diff["counts"] == (0, 0), diff
