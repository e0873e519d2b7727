"""Transaction amount reports. They read the fact tables, so each transaction is counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.measures import is_kind, net_total, total, total_of
from tallyhouse.functions.times import month_start
from tallyhouse.operators.frames import top_rows


def currency_totals_by_day(transactions: DataFrame) -> DataFrame:
    """Aggregate deposit and withdrawal counts and amounts per day and currency."""
    return transactions.groupBy("date", "currency").agg(
        count_if(is_kind("deposit")).alias("deposit_count"),
        count_if(is_kind("withdrawal")).alias("withdrawal_count"),
        total_of("deposit").alias("deposit_amount"),
        total_of("withdrawal").alias("withdrawal_amount"),
        net_total().alias("net_amount"),
    )


def running_net_flow(transactions: DataFrame) -> DataFrame:
    """Compute daily deposits minus withdrawals per user and currency, with a running total."""
    cumulative_window = (
        Window.partitionBy("user_id", "currency")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        transactions.groupBy("user_id", "currency", "date")
        .agg(net_total().alias("net_amount"))
        .withColumn("running_amount", F.sum("net_amount").over(cumulative_window))
    )


def top_depositors(deposits: DataFrame, limit: int = 10) -> DataFrame:
    """Return top depositors by amount per month and currency, breaking ties by lowest user id."""
    totals = deposits.groupBy(
        month_start("event_date").alias("month"), "currency", "user_id"
    ).agg(total("amount").alias("total_amount"), count("*").alias("qty_deposits"))
    order_by = "total_amount DESC, user_id"
    return top_rows(totals, ["month", "currency"], order_by, limit, "position").select(
        "month", "currency", "position", "user_id", "total_amount", "qty_deposits"
    )


def withdrawal_status_by_interface(withdrawals: DataFrame) -> DataFrame:
    """Count withdrawals and users per month, interface and status, with each status's share."""
    group_cols = ["month", "interface"]
    counts_by_user = (
        withdrawals.withColumn("month", month_start("event_date"))
        .groupBy(*group_cols, "tx_status", "user_id")
        .count()
    )
    status_counts = counts_by_user.groupBy(*group_cols, "tx_status").agg(
        F.sum("count").alias("withdrawal_count"), count("*").alias("user_count")
    )
    # Statuses can be free text, so a window partition per interface would be unbounded in size.
    totals = counts_by_user.groupBy(*group_cols).agg(
        F.sum("count").alias("channel_count")
    )
    return (
        status_counts.join(totals, group_cols)
        .withColumn("share", col("withdrawal_count") / col("channel_count"))
        .drop("channel_count")
    )
