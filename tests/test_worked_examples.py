"""Test queries against hand-computed results on a small dataset, including ties and nulls."""

from datetime import date
from math import sqrt

import pytest

from tests.comparing import assert_same_rows
from tests.shop import event, spend, write_shop
from touchledger.queries import get_all_queries
from touchledger.sources.tables import create_local_dataframe

SEARCH = "Paid Search"
MONDAY = date(2026, 6, 29)
JULY = {day: date(2026, 7, day) for day in range(1, 7)}
MUG_ITEMS = [{"item_id": "mug", "price": 10.0}, None, {"item_id": "mug"}]
PURCHASE = event("a", 3, "07-06 10:00", "purchase", "Direct", 100.0, items=MUG_ITEMS)
PURCHASE_TS = PURCHASE["event_timestamp"]
PHONE_DEVICE = {
    "category": "phone",
    "operating_system": "Ash",
    "web_info": {"browser": "Kite"},
}
ABY_GEO = {"country": "Norvania", "city": "Aby"}

SHOP = {
    "raw_web_events": [
        # Two events with the same timestamp but conflicting operating system and city.
        event(
            "a",
            1,
            "07-03 10:00",
            "session_start",
            SEARCH,
            device={"operating_system": "Zed"},
        ),
        event(
            "a", 1, "07-03 10:00", "page_view", SEARCH, device=PHONE_DEVICE, geo=ABY_GEO
        ),
        event(
            "a", 2, "07-04 10:00", channel=None, params={"engagement_time_msec": 600}
        ),
        PURCHASE,
        PURCHASE | {"items": [{"item_id": "pen", "price": 5.0}]},
        event("b", 1, "07-05 10:00", "purchase", "Direct", 40.0, geo=None),
        event("c", 1, "07-03 12:00", "page_view", "Social"),
        event("c", 1, "07-03 12:01", "session_start", "Social"),
        event("d", 1, "07-05 23:00", "view_item", SEARCH),
        event("", 9, "07-05 13:00", "purchase", "Email", 999.0),
        event("c", None, "07-05 13:00", "purchase", "Email", 7.0),
    ],
    "raw_ad_spend": [
        spend("20260703", SEARCH, "k", 30.0),
        spend("20260704", SEARCH, "k", -1.0),
        spend("20260706", SEARCH, "k", 0.0),
        spend("20260706", "direct", "k", 12.0),
    ],
    # Customer 0 was deleted from the CRM but still links both devices into one household.
    "crm_device_links": [
        {"customer_id": customer, "user_pseudo_id": user}
        for customer, user in [
            (0, "a"),
            (0, "b"),
            (1, "a"),
            (1, "a"),
            (3, "a"),
            (2, "b"),
        ]
    ],
    "crm_customers": [
        {"customer_id": 1, "first_order_date": JULY[6], "lifetime_value_usd": 300.0},
        {"customer_id": 2, "first_order_date": JULY[4]},
        {"customer_id": 3, "lifetime_value_usd": 999.0},
    ],
    "geo_timezones": [
        ABY_GEO | {"time_zone": "Asia/Kolkata"},
        {"country": "Norvania", "city": "Hale", "time_zone": "Europe/Berlin"},
    ],
}

EXPECTED = {
    "purchase_funnel": [
        (SEARCH, 1, "session_start", 1, 1, None),
        (SEARCH, 2, "page_view", 1, 1, 1.0),
        (SEARCH, 3, "view_item", 1, 0, 0.0),
        ("Social", 1, "session_start", 1, 1, None),
        ("Social", 2, "page_view", 1, 0, 0.0),
        (None, 2, "page_view", 1, 0, None),
        ("Direct", 8, "purchase", 2, 0, None),
    ],
    "acquisition_cohorts": [
        (MONDAY, SEARCH, 0, 2, 2, 0.0, 1.0),
        (MONDAY, SEARCH, 1, 2, 1, 100.0, 0.5),
        (MONDAY, "Direct", 0, 1, 1, 40.0, 1.0),
        (MONDAY, "Social", 0, 1, 1, 0.0, 1.0),
    ],
    "local_hour_performance": [
        ("Norvania", 15, 1, 0, 0.0),
        ("Norvania", 12, 2, 1, 100.0),
        ("Norvania", 14, 1, 0, 0.0),
        ("Norvania", 1, 1, 0, 0.0),
        (None, None, 1, 1, 40.0),
    ],
    "device_performance": [
        ("phone", "Ash", "Kite", 1, 1, 0, 0.0, 0.0, 0.0),
        (None, None, None, 5, 4, 2, 140.0, 120.0, 0.4),
    ],
    "customer_acquisition_cost": [
        (SEARCH, 30.0, 0, 0, None),
        ("Direct", 12.0, 1, 1, 12.0),
        ("Social", None, 0, 0, None),
        (None, None, 0, 0, None),
    ],
    "last_non_direct_attribution": [
        ("a-3", "a-1", JULY[3], SEARCH, 1, 3, False, 100.0),
        ("b-1", "b-1", JULY[5], "Direct", 1, 1, True, 40.0),
    ],
    "fact_purchase_items": [
        ("a-3", PURCHASE_TS, 1, JULY[6], "Direct", "mug", None, None, 10.0),
        ("a-3", PURCHASE_TS, 3, JULY[6], "Direct", "mug", None, None, None),
    ],
    "product_attribution": [
        ("mug", SEARCH, "first_touch", 2.0, 10.0),
        ("mug", "Direct", "last_touch", 2.0, 10.0),
        *[
            ("mug", channel, "linear", 2 / 3, 10 / 3)
            for channel in (SEARCH, None, "Direct")
        ],
        ("mug", SEARCH, "position_based", 0.8, 4.0),
        ("mug", None, "position_based", 0.4, 2.0),
        ("mug", "Direct", "position_based", 0.8, 4.0),
    ],
    "lifetime_value_attribution": [
        (SEARCH, "first_touch", 1.0, 300.0),
        ("Direct", "first_touch", 1.0, 0.0),
        ("Direct", "last_touch", 2.0, 300.0),
        (SEARCH, "linear", 1 / 3, 100.0),
        (None, "linear", 1 / 3, 100.0),
        ("Direct", "linear", 4 / 3, 100.0),
        (SEARCH, "position_based", 0.4, 120.0),
        (None, "position_based", 0.2, 60.0),
        ("Direct", "position_based", 1.4, 120.0),
    ],
    "cross_device_attribution": [
        (SEARCH, 2, 1, 140.0, 0.0, 40 / 3 + 25, 16.0 + 40),
        (None, 2, 1, 0.0, 0.0, 40 / 3 + 25, 8.0 + 10),
        ("Direct", 3, 1, 0.0, 140.0, 40 / 3 + 50, 16.0 + 10 + 40),
    ],
    "attribution_uncertainty": [
        (SEARCH, "first_touch", 100.0, sqrt(75**2 + 3 * 25**2)),
        ("Direct", "first_touch", 40.0, sqrt(30**2 + 3 * 10**2)),
        ("Direct", "last_touch", 140.0, sqrt(65**2 + 5**2 + 2 * 35**2)),
    ],
    "revenue_bridge": [
        (1, "raw", 11, 5, 1246.0, 0),
        (2, "deduplicated", 10, 4, 1146.0, 1),
        (3, "with_user", 9, 3, 147.0, 1),
        (4, "with_session", 8, 2, 140.0, 1),
        (5, "reported", 7, 2, 140.0, 1),
    ],
    "spend_coverage_gaps": [
        (SEARCH, JULY[4], JULY[5], 2, 1, 1, 0.0),
        ("Direct", JULY[3], JULY[5], 3, 3, 1, 40.0),
    ],
}
ROW_FILTERS = {
    "purchase_funnel": "sessions_with_event > 0",
    "attribution_uncertainty": "attribution_model LIKE '%touch'",
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(spark, tmp_path, name):
    result = get_all_queries()[name](spark, write_shop(tmp_path, **SHOP))
    expected = create_local_dataframe(
        spark, EXPECTED[name], result.schema.toNullable().toDDL()
    )
    assert_same_rows(result.where(ROW_FILTERS.get(name, "true")), expected)
