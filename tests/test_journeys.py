"""Jobs that follow users, clients and sensors over time, each against its reference statement, on clean and on odd tables."""

import pytest

from eventide.plans import access, journeys, logins, sensors
from tests.compare import assert_same

CASES = [
    (journeys.purchase_funnel, journeys.PURCHASE_FUNNEL_SQL),
    (journeys.user_visits, journeys.USER_VISITS_SQL),
    (journeys.install_attribution, journeys.INSTALL_ATTRIBUTION_SQL),
    (journeys.hourly_order_report, journeys.HOURLY_ORDER_REPORT_SQL),
    (journeys.next_items, journeys.NEXT_ITEMS_SQL),
    (journeys.bought_together, journeys.BOUGHT_TOGETHER_SQL),
    (access.client_peak_rates, access.CLIENT_PEAK_RATES_SQL),
    (sensors.sensor_minute_series, sensors.SENSOR_MINUTE_SERIES_SQL),
    (logins.account_takeovers, logins.ACCOUNT_TAKEOVERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_large_baskets_are_compared_in_parts(spark):
    rows = [(user, f"i{k}", 2) for user, size in (("a", 9), ("b", 5)) for k in range(size)]
    baskets = spark.createDataFrame(rows, "user_id string, item_id string, n_buyers long")
    got = {(r.item_id, r.other_id): r.buyers for r in journeys.shared_buyers(baskets, part_items=2).collect()}
    assert got == {(f"i{a}", f"i{b}"): 2 if b < 5 else 1 for b in range(9) for a in range(b)}
