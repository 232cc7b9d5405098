"""CRM customer metrics: acquisition cost and lifetime value by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.attribution import channel_credit
from touchledger.relational import union_by_name


def get_first_conversions(
    sessions: DataFrame, customers: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each customer's earliest purchasing session across their linked users.

    A user linked to several accounts is assigned to the lowest `customer_id` that still exists.
    Every aggregation is a minimum with a map-side combine, so shared devices do not cause skew.
    """
    user_to_customer_df = (
        links.join(customers, "customer_id", "left_semi")
        .groupBy("user_pseudo_id")
        .agg(F.min("customer_id").alias("customer_id"))
    )
    conversion = F.struct("session_start_ts", "session_key", "session_date", "channel")
    purchases_by_user = sessions.where("has_purchase").groupBy("user_pseudo_id")
    return (
        purchases_by_user.agg(F.min(conversion).alias("conversion"))
        .join(user_to_customer_df, "user_pseudo_id")
        .groupBy("customer_id")
        .agg(F.min("conversion").alias("conversion"))
        .join(customers, "customer_id")
        .select("customer_id", "first_order_date", "lifetime_value_usd", "conversion.*")
    )


def customer_acquisition_cost(
    conversions: DataFrame, sessions: DataFrame, spend: DataFrame
) -> DataFrame:
    """Divide each channel's spend by the number of customers whose first-ever order came through it.

    `conversions` is the output of `get_first_conversions`. Spend with a null channel is excluded.
    """
    combined_df = union_by_name(
        sessions.select("channel"),
        spend.selectExpr("channel", "IF(channel IS NULL, NULL, spend) AS spend"),
        conversions.selectExpr(
            "channel",
            "coalesce(first_order_date < session_date, false) AS has_ordered_before",
        ),
    )
    return (
        combined_df.groupBy(F.col("channel").alias("channel_name"))
        .agg(
            F.sum("spend").alias("total_spend"),
            F.count_if(~F.col("has_ordered_before")).alias("new_customers"),
            F.count_if("has_ordered_before").alias("returning_customers"),
        )
        .withColumn("acquisition_cost", F.try_divide("total_spend", "new_customers"))
    )


def lifetime_value_attribution(
    conversions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Attribute customers and lifetime value to channels, given `get_first_conversions` output."""
    lifetime_values_df = conversions.selectExpr(
        "session_key", "coalesce(lifetime_value_usd, 0) AS value"
    )
    return (
        channel_credit(sessions)
        .join(lifetime_values_df, "session_key")
        .groupBy("channel", "attribution_model")
        .agg(
            F.sum("credit").alias("attributed_customers"),
            F.expr("sum(credit * value)").alias("attributed_value_usd"),
        )
    )
