"""Explicit schemas for the two raw feeds. All fields are nullable."""

# One record per tracked event, in the analytics export format.
WEB_EVENTS = """
    event_date STRING,
    event_timestamp BIGINT,
    event_name STRING,
    user_pseudo_id STRING,
    user_first_touch_timestamp BIGINT,
    device STRUCT<category: STRING, operating_system: STRING, web_info: STRUCT<browser: STRING>>,
    geo STRUCT<country: STRING, city: STRING>,
    traffic_source STRUCT<medium: STRING, source: STRING>,
    event_params ARRAY<STRUCT<
        key: STRING,
        value: STRUCT<string_value: STRING, int_value: BIGINT, double_value: DOUBLE>
    >>,
    ecommerce STRUCT<transaction_id: STRING, purchase_revenue: DOUBLE, currency_note: STRING>,
    items ARRAY<STRUCT<item_id: STRING, item_name: STRING, item_category: STRING, price: DOUBLE>>
"""

# One record per day, channel and campaign, as reported by vendors.
AD_SPEND_TYPES = {
    "event_date": "STRING",
    "channel": "STRING",
    "campaign": "STRING",
    "impressions": "BIGINT",
    "clicks": "BIGINT",
    "spend": "DOUBLE",
    "currency": "STRING",
}
AD_SPEND = ", ".join(
    f"{name} {data_type}" for name, data_type in AD_SPEND_TYPES.items()
)
