"""Offer and audience reports, pre-aggregated to avoid the offer-subscriber fan-out join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    theta_sketch_estimate,
    when,
)

from martline.functions.aggregates import distinct_sketch, merge_sketches, total
from martline.functions.rules import first_matching_rule
from martline.offers.messages import CLOCK, END, START, is_active
from martline.offers.subscribers import audience_sizes
from martline.operators.joins import look_up
from martline.operators.latest import latest_per_key

TRAILING_DAYS = 7


def _arrival_day() -> Column:
    return col("msg_ts").cast("date").alias("arrival_day")


def daily_outcomes(offers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Count messages and the resulting pushes by arrival day and outcome."""
    rejection_reason = first_matching_rule(
        {
            "invalid": expr(
                f"restaurant_id IS NULL OR {START} IS NULL OR {END} IS NULL"
            ),
            "not_started": col(START) >= col(CLOCK),
            "expired": col(END) <= col(CLOCK),
        }
    )
    counts = offers.groupBy(
        _arrival_day(), "restaurant_id", rejection_reason.alias("refusal")
    ).count()
    delivery_status = when(col("subscribers").isNull(), "no_subscribers").otherwise(
        "delivered"
    )
    push_count = when(col("refusal").isNull(), col("count") * col("subscribers"))
    return (
        counts.join(audience_sizes(subscribers), "restaurant_id", "left")
        .groupBy("arrival_day", coalesce("refusal", delivery_status).alias("outcome"))
        .agg(F.sum("count").alias("messages"), total(push_count).alias("pushes"))
    )


def campaign_reach(offers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return the reach of each campaign whose latest version is active at the evaluation time."""
    versions = offers.filter(col("adv_campaign_id").isNotNull()).select(
        "msg_seq",
        "adv_campaign_id",
        "restaurant_id",
        "adv_campaign_content",
        START,
        END,
        CLOCK,
    )
    active_campaigns = latest_per_key(versions, ["adv_campaign_id"]).filter(is_active())
    return look_up(
        active_campaigns, audience_sizes(subscribers), "restaurant_id", "left"
    ).select(
        "adv_campaign_id",
        "restaurant_id",
        "adv_campaign_content",
        (col(END) - col(CLOCK)).alias("seconds_left"),
        coalesce("known_clients", lit(0)).alias("reach"),
    )


def estimated_audience(offers: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Estimate the distinct clients reached per arrival day and over the trailing week.

    A theta sketch of clients is built once per restaurant. These are merged into daily sketches,
    which are in turn merged into weekly ones.
    """
    restaurant_sketches = (
        subscribers.filter(col("client_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(distinct_sketch(col("client_id")).alias("clients"))
    )
    daily_sketches = (
        offers.filter(is_active())
        .select(_arrival_day(), "restaurant_id")
        .distinct()
        .join(restaurant_sketches, "restaurant_id")
        .groupBy("arrival_day")
        .agg(
            count("*").alias("restaurants"), merge_sketches("clients").alias("clients")
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(TRAILING_DAYS - 1)))
        )
        .groupBy(date_add("arrival_day", "days_later").alias("arrival_day"))
        .agg(
            F.max(when(is_same_day, col("restaurants"))).alias("restaurants"),
            F.max(when(is_same_day, theta_sketch_estimate("clients"))).alias(
                "approx_clients"
            ),
            theta_sketch_estimate(merge_sketches("clients")).alias("approx_clients_7d"),
        )
        .filter(col("restaurants").isNotNull())
    )
