"""Builders for raw test data. All users, customers and amounts are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchledger.sources import schemas
from touchledger.vocabulary import CHANNELS, FUNNEL_STEPS

SCHEMAS = {
    "raw_web_events": schemas.WEB_EVENTS,
    "late_web_events": f"{schemas.WEB_EVENTS}, batch_number BIGINT",
    "unfiltered_web_events": schemas.WEB_EVENTS,
    "traffic_reviews": "review_id BIGINT, reviewed_on DATE, user_pseudo_id STRING, verdict STRING",
    "raw_ad_spend": schemas.AD_SPEND,
    "ad_spend_revisions": f"revision_id BIGINT, revised_at TIMESTAMP, {schemas.AD_SPEND}",
    "crm_customers": "customer_id BIGINT, first_order_date DATE, lifetime_value_usd DOUBLE",
    "crm_device_links": "customer_id BIGINT, user_pseudo_id STRING, linked_at TIMESTAMP",
    "geo_timezones": "country STRING, city STRING, time_zone STRING",
}
SESSIONS_SCHEMA = """session_key STRING, user_pseudo_id STRING, session_date DATE,
              session_start_ts TIMESTAMP, channel STRING, has_purchase BOOLEAN,
              purchase_revenue_usd DOUBLE"""
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc_datetime(timestamp: str | datetime) -> datetime:
    """Parse a string such as '07-03 10:00' as a UTC datetime in 2026; return datetimes as is."""
    return (
        datetime.fromisoformat(f"2026-{timestamp}Z")
        if isinstance(timestamp, str)
        else timestamp
    )


def param(key, value):
    """Build an `event_params` entry, storing the value in the field that matches its type."""
    field = {str: "string_value", int: "int_value", float: "double_value"}.get(
        type(value)
    )
    return {"key": key, "value": {field: value} if field else None}


def event(
    user, session, timestamp, name="page_view", channel="Direct", revenue=None, **fields
):
    """Build a raw web event whose defaults pass all data quality checks."""
    event_ts = to_utc_datetime(timestamp)
    extra_params = [param(*pair) for pair in fields.pop("params", {}).items()]
    return {
        "event_date": f"{event_ts:%Y%m%d}",
        "event_timestamp": (event_ts - EPOCH) // timedelta(microseconds=1),
        "event_name": name,
        "user_pseudo_id": user,
        "geo": {"country": "Norvania", "city": "Hale"},
        "traffic_source": {"medium": channel, "source": "example.org"},
        "event_params": [param("ga_session_id", session), *extra_params],
        "ecommerce": {
            "transaction_id": f"T{user}{session}",
            "purchase_revenue": revenue,
        },
        **fields,
    }


def spend(day, channel, campaign, cost, impressions=100, clicks=10, **fields):
    """Build a raw ad spend row."""
    values = (day, channel, campaign, impressions, clicks, cost, "USD")
    return dict(zip(schemas.AD_SPEND_TYPES, values)) | fields


def visit(user, session, timestamp, channel, revenue=None):
    """Build a session row with the journey columns. A non-null revenue marks a conversion."""
    start_ts = to_utc_datetime(timestamp)
    return {
        "session_key": f"{user}-{session}",
        "user_pseudo_id": user,
        "session_date": start_ts.date(),
        "session_start_ts": start_ts,
        "channel": channel,
        "has_purchase": revenue is not None,
        "purchase_revenue_usd": revenue or 0.0,
    }


def _to_arrow(rows, schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows, schema="raw_web_events"):
    """Create a DataFrame from dicts. `schema` is a raw table name or a DDL string."""
    return spark.createDataFrame(_to_arrow(rows, SCHEMAS.get(schema, schema)))


def write_file(path: Path, rows, table="raw_web_events") -> None:
    """Write rows of a raw table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(rows, SCHEMAS[table]), path)


def write_shop(output_dir: Path, **tables) -> str:
    """Write all raw tables to `output_dir`; omitted tables are written empty."""
    for name in SCHEMAS:
        write_file(output_dir / f"{name}.parquet", tables.get(name, []), name)
    return str(output_dir)


def make_small_shop() -> dict:
    """Build a dataset small enough to verify by hand: three known buyers and one anonymous."""
    return {
        "raw_web_events": [
            event("a", 1, "07-03 10:00", "session_start", "Paid Search"),
            event("a", 1, "07-03 10:00", "session_start", "Paid Search"),
            event("a", 2, "07-04 10:00", "page_view", "Social"),
            event("a", 3, "07-05 23:59", "page_view", "Email"),
            event("a", 3, "07-06 00:01:30", "purchase", "Direct", 60.0),
            event(
                "a",
                4,
                "07-06 10:00",
                "purchase",
                "Direct",
                100.0,
                params={"currency": "MYR"},
            ),
            event("b", 1, "07-03 11:00", "page_view", "Social"),
            event("b", 2, "07-04 11:00", "purchase", "Paid Search", 40.0),
            event("c", 1, "07-05 12:00", "purchase", "Direct", 20.0),
            event("", 9, "07-05 13:00", "purchase", "Email", 999.0),
        ],
        "raw_ad_spend": [
            spend("20260703", "Paid Search", "k1", 30.0, 1000, 50),
            spend("20260703", "paid search", "k1", 30.0, 1000, 50),
            spend("20260703", "Paid Search", "k2", 10.0, 1000, 30),
            spend("20260704", "Social", "k3", 20.0, 500, 20),
            spend("20260704", "Social", "k4", -5.0, 500, 20),
            spend("20260705", "Email", "k5", None, 200, 10),
            spend("20260707", "Referral", "k6", 0.0, 100, 5),
        ],
    }


def make_edge_case_shop(seed: int = 0) -> dict:
    """Generate a dataset with frequent ties, nulls, conflicting duplicates and mismatched dates."""
    rng = random.Random(seed)
    users = [None, "", " ", "é|-", *["kiosk"] * 12, *[f"u{i}" for i in range(30)]]
    start = to_utc_datetime("12-20 22:00")

    def pick(*options):
        return rng.choice(options)

    def make_random_event():
        user = pick(*users)
        session = rng.randrange(40 if user == "kiosk" else 1 + len(user or "") % 3)
        session_rng = random.Random(f"{seed}{user}{session}")
        event_ts = start + timedelta(
            days=session_rng.choice([0, 1, 1, 7, 8, 12, 30, 31]), hours=pick(0, 0, 1, 3)
        )
        item = {"item_id": pick("i1", "i2", None), "price": pick(2.5, 4.0, None)}
        row = event(
            user,
            pick(*[session] * 15, None),
            event_ts,
            pick(*FUNNEL_STEPS, "session_start", "page_view", "purchase", "Purchase"),
            pick(
                *[session_rng.choice([*CHANNELS, None, None])] * 6,
                "email",
                "",
                "(unknown)",
                None,
            ),
            pick(None, 0.0, -3.0, 19.99, 250.0),
            params={
                "ga_session_number": pick(1, 2, None, "3"),
                "engagement_time_msec": pick(None, 0, 1500),
                "page_location": pick(None, "/a", "/b" * 3000),
                pick("currency", "discount_code", None): pick("", "MYR", "USD", 1.5),
                "ga_session_id": 99,
            },
            geo=pick(
                None,
                {"country": pick("ÎLE VERANE", "norvania"), "city": pick("Hale", None)},
            ),
            device=pick(
                None, {"category": "mobile", "web_info": pick(None, {"browser": "Öl"})}
            ),
            items=pick(None, [], [item], [item, None, item]),
        )
        mismatched_date = {
            "event_date": f"{event_ts - timedelta(days=pick(1, 9)):%Y%m%d}"
        }
        return row | pick(
            *[{}] * 12, mismatched_date, {"event_params": pick(None, [], [None])}
        )

    def make_random_spend(**fields):
        day = f"{start + timedelta(days=rng.randrange(-2, 12)):%Y%m%d}"
        channel = pick("Paid Search", "PAID SEARCH", "social", "Social ", "Email", None)
        cost = pick(None, -1.0, -0.0, 0.0, 7.25, 40.0)
        campaign = pick("k", "K", None)
        impressions = pick(0, 90, None)
        return spend(day, channel, campaign, cost, impressions, pick(0, 3), **fields)

    events = [make_random_event() for _ in range(700)]
    late_events = [make_random_event() for _ in range(80)] + events[:20]
    revised_at = [start + timedelta(days=pick(40, 41)) for _ in range(60)]
    return {
        "raw_web_events": events + events[:40],
        "late_web_events": [
            row | {"batch_number": pick(1, 2, 5)} for row in late_events
        ],
        "raw_ad_spend": [make_random_spend() for _ in range(150)],
        "ad_spend_revisions": [
            make_random_spend(revision_id=i, revised_at=ts)
            for i, ts in enumerate(revised_at)
        ],
        "crm_customers": [
            {
                "customer_id": customer_id,
                "first_order_date": pick(None, date(2026, 1, 1), date(2026, 12, 21)),
                "lifetime_value_usd": pick(None, 80.0, 300.0),
            }
            for customer_id in range(2, 25)
        ],
        "crm_device_links": [
            {
                "customer_id": rng.randrange(25),
                "user_pseudo_id": user,
                "linked_at": start,
            }
            for user in [*rng.choices(users, k=40), "ghost"]
        ],
        "geo_timezones": [
            {
                "country": "Île Verane",
                "city": "Hale",
                "time_zone": "Australia/Adelaide",
            },
            {"country": "NORVANIA", "city": "Hale", "time_zone": "Europe/Oslo"},
        ],
    }
