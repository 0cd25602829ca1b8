"""Topic-side jobs against their reference SQL (DuckDB parses the JSON independently)."""

from __future__ import annotations

import pytest

from latewatch.plans import topic_audits as ta
from latewatch.plans import topic_jobs as tj
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (tj.bronze_layer_batch, tj.BRONZE_SQL),
    (tj.layer_row_counts, tj.LAYER_ROW_COUNTS_SQL),
    (tj.category_distribution, tj.CATEGORY_DISTRIBUTION_SQL),
    (tj.delayed_breakdown, tj.DELAYED_BREAKDOWN_SQL),
    (tj.delay_five_number_summary, tj.DELAY_FIVE_NUMBER_SQL),
    (tj.topic_delay_by_route, tj.TOPIC_DELAY_BY_ROUTE_SQL),
    (tj.topic_network_summary, tj.TOPIC_NETWORK_SUMMARY_SQL),
    (ta.check_unique, ta.CHECK_UNIQUE_SQL),
    (ta.topic_offset_gaps, ta.TOPIC_OFFSET_GAPS_SQL),
    (ta.duplicate_payload_audit, ta.DUPLICATE_PAYLOAD_SQL),
    (ta.malformed_message_quarantine_batch, ta.MALFORMED_QUARANTINE_SQL),
    (ta.silver_rejects_audit, ta.SILVER_REJECTS_SQL),
    (ta.route_spelling_audit, ta.ROUTE_SPELLING_SQL),
    (ta.ingest_lag_percentiles, ta.INGEST_LAG_SQL),
    (ta.late_message_audit, ta.LATE_MESSAGE_SQL),
    (ta.poll_volume_report, ta.POLL_VOLUME_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_topic_job_matches_sql(spark, sf, job, sql):
    root = data_root(sf)
    assert_same_rows(job(spark, root), root, sql)
