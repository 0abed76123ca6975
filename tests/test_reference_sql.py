"""Every job that has reference SQL returns the same rows as that SQL. Jobs are checked on
the copy with nulls, repeats and repeated keys; the ones that only read are also checked at
the sf0.01 scale."""

import os

import pytest

from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.conftest import data_root
from trialguard import jobs, sql

# Jobs that write tables (gate, gold, streaming) run longer; they are checked on one folder.
WRITING = {
    "gated_ingest_shipments", "gated_ingest_sites", "gated_ingest_dosing_events", "stage_batch",
    "ensure_table", "read_staged", "quarantine_rows", "publish_outcome", "publish_clean_batch",
    "publish_valid_subset", "resume_ingest_after_stop", "current_shipment_state", "gold_cold_chain",
    "gold_dosing_deviation", "gold_enrollment_risk", "gold_tables", "daily_ingest_and_rules",
    "streaming_shipment_gate", "streaming_cold_chain_alerts", "streaming_dosing_alerts",
}
CASES = [(n, "odd") for n in sql.available()] + [
    (n, "sf0.01") for n in sql.available() if n not in WRITING
]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_reference_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, tables_dir)
    want = duck_rows(duck(tables_dir), sql.load(name))
    assert_same(spark_rows(df), want)
