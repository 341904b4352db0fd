"""The load from feed pages. Pages and records are made up for the tests, some of them deliberately broken."""

import json
from datetime import datetime
from crashlens.plans.risk import INJURY_RISK_SQL, injury_risk_by_condition
from tests.conftest import assert_same_rows, duck

PAGES = "page_id long, dataset string, page_offset long, page_size int, fetched_at timestamp, http_status int, body string"


def page(number, dataset, offset, records, status=200, size=2):
    body = records if isinstance(records, str) else json.dumps(records)
    return number, dataset, offset, size, datetime(2024, 1, 1, 0, number), status, body


def test_injury_risk_equals_sql(spark, sf001):
    assert_same_rows(injury_risk_by_condition(spark, sf001), duck(sf001), INJURY_RISK_SQL)
