"""Source data quality audits and reconciliation between layers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lead,
    lit,
    max_by,
    percentile,
    sequence,
    struct,
    unix_date,
    when,
)

from tallyhouse import tables
from tallyhouse.days import Days
from tallyhouse.functions.measures import total
from tallyhouse.functions.times import day_literal
from tallyhouse.operators.cleaning import has_key
from tallyhouse.operators.frames import union_all, union_tables
from tallyhouse.operators.merges import diff_rows
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.tables import TEXT, TOTAL, USER_LEVEL, Table

VALUES_PER_TASK = 500_000
FREQUENT_SHARE = 0.002

# Per-row expression summed into each curated table's control total. The two 38-digit sums are cast
# to a lower precision before being added, because Spark would otherwise reduce the scale by one.
_CONTROL_VALUES = {
    tables.DIM_USER: "CAST(last_login IS NOT NULL AS INT)",
    tables.DIM_USER_JURISDICTION: "current_level",
    tables.FACT_DEPOSIT: "amount",
    tables.FACT_WITHDRAWAL: "amount",
    tables.FACT_USER_LEVEL: "level",
    tables.USER_DAILY_SNAPSHOT: "qty_deposits + qty_withdrawals + qty_logins",
    tables.DAILY_STATS: (
        "CAST(total_deposit_amount AS DECIMAL(37,8))"
        " + CAST(total_withdrawal_amount AS DECIMAL(37,8))"
    ),
}


def control_totals(curated: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute a row count and an exact total per curated table and day, for comparing loads."""
    values = {
        table: df.selectExpr(
            _day_expr(table), f"CAST({_CONTROL_VALUES[table]} AS {TOTAL}) AS value"
        )
        for table, df in curated.items()
    }
    totals = (
        union_tables(values)
        .groupBy("table_name", "day")
        .agg(count("*").alias("row_count"), total("value").alias("total"))
    )
    return _with_day_label(totals)


def diff_curated_tables(
    before: Mapping[Table, DataFrame], after: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count inserts, updates and deletes from `before` to `after` per changed table and day.

    Rows are matched on key and day, so an id whose date changed counts as a delete on one day and
    an insert on another.
    """
    changes = {}
    for table, before_df in before.items():
        key = [
            name
            for name in table.stored_columns
            if name in (*table.key, table.day_column)
        ]
        changes[table] = diff_rows(
            table.conform(before_df), table.conform(after[table]), key
        )
    return count_changes(changes)


def count_changes(diffs: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the rows of each `change` type per table and day."""
    changes = {
        table: df.selectExpr(_day_expr(table), "change") for table, df in diffs.items()
    }
    change_types = ("insert", "update", "delete")
    counts = (
        expr(f"count_if(change = '{change}') AS {change}s") for change in change_types
    )
    return _with_day_label(
        union_tables(changes).groupBy("table_name", "day").agg(*counts)
    )


def compare_row_counts(
    raw: Mapping[Table, DataFrame], trusted: Mapping[Table, DataFrame]
) -> DataFrame:
    """Compare raw and trusted row counts per source table and day (overall for undated tables)."""
    counts = (
        union_all(
            [_daily_counts(raw, "raw_rows"), _daily_counts(trusted, "trusted_rows")]
        )
        .groupBy("table_name", "day")
        .agg(*(total(name).alias(name) for name in ("raw_rows", "trusted_rows")))
    )
    return _with_day_label(counts)


def _daily_counts(dfs: Mapping[Table, DataFrame], name: str) -> DataFrame:
    counts = {}
    for table, df in dfs.items():
        group_cols = [expr(_day_expr(table))] if table.day_column else []
        counts[table] = df.groupBy(*group_cols).agg(count("*").alias(name))
    return union_tables(counts)


def summarize_raw_increments(raw: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the row count and `seq` range of each daily raw increment."""
    return (
        _select_and_union(raw, "event_date", "seq")
        .groupBy("table_name", "event_date")
        .agg(
            count("*").alias("row_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def late_arrival_profile(raw: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute each table's distribution of arrival delays, in days from event to batch date."""
    cumulative_window = Window.partitionBy("table_name").orderBy("delay_days")
    table_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_total = F.sum("row_count")
    return (
        _select_and_union(raw, "event_date", "batch_date")
        .where(col("event_date").isNotNull())
        .groupBy("table_name", datediff("batch_date", "event_date").alias("delay_days"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_date").alias("event_days"),
        )
        .withColumn(
            "cumulative_share",
            row_total.over(cumulative_window) / row_total.over(table_window),
        )
    )


def detect_volume_anomalies(
    sources: Mapping[Table, DataFrame],
    first: date = date.min,
    last: date | None = None,
    factor: int = 3,
    lookback: int = 14,
) -> DataFrame:
    """Flag days in a range when a table's data is `missing`, or `factor` times too `low` or `high`.

    A load cannot distinguish a missing or partial delivery from a low-volume day, so counts are
    compared with a baseline. `usual_rows` is the median of the previous `lookback` non-empty days,
    including days outside the range. `last` defaults to the latest date in any table.

    Every empty day after a table's first row is flagged as missing, regardless of gap length.
    `steady_days` counts the non-empty days among the `lookback` days ending on the most recent
    non-empty day. It is high during an outage of a daily feed, and 1 for the years following a
    single row with a bad timestamp.
    """
    day = col("event_date")
    row_count = col("row_count")
    baseline = col("usual_rows")
    day_window = Window.partitionBy("table_name").orderBy(day)
    # The data is already aggregated to one row per table and day, so a global window is cheap.
    end = day_literal(last) if last else F.max(day).over(Window.partitionBy(lit(0)))
    range_window = Window.partitionBy("table_name").orderBy(unix_date(day))
    date_spine = (
        _select_and_union(sources, "event_date")
        .where(Days.through(last or date.max).covers("event_date"))
        .groupBy("table_name", "event_date")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "before": percentile(row_count, 0.5).over(
                    day_window.rowsBetween(-lookback, -1)
                ),
                "after": percentile(row_count, 0.5).over(
                    day_window.rowsBetween(1 - lookback, 0)
                ),
                "steady_days": count("*").over(
                    range_window.rangeBetween(1 - lookback, 0)
                ),
                "until": coalesce(lead(day).over(day_window) - 1, end),
            }
        )
        .withColumn("day", explode(sequence(day, "until")))
    )
    has_rows = col("day") == day
    daily_volumes = date_spine.select(
        "table_name",
        col("day").alias("event_date"),
        when(has_rows, row_count).otherwise(0).alias("row_count"),
        when(has_rows, col("before")).otherwise(col("after")).alias("usual_rows"),
        "steady_days",
    )
    anomaly_type = (
        when(row_count == 0, "missing")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
    )
    classified = daily_volumes.where(Days.since(first).covers("event_date")).withColumn(
        "verdict", anomaly_type
    )
    return classified.where("verdict IS NOT NULL")


def profile_columns(raw: Mapping[Table, DataFrame]) -> DataFrame:
    """Profile each declared column: missing values, exact distinct count and max string length."""
    spark = next(iter(raw.values())).sparkSession
    profiles = run_concurrently(
        spark, (partial(_profile_table, df, table) for table, df in raw.items())
    )
    return union_tables(dict(zip(raw, profiles)))


def _profile_table(rows: DataFrame, table: Table) -> DataFrame:
    profiles = []
    for name, data_type in table.columns.items():
        length = F.length(name) if data_type == TEXT else lit(None).cast("int")
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(col(name).isNull()).alias("null_count"),
                count_if(length == 0).alias("empty_count"),
                F.max(length).alias("max_length"),
            )
        )
    counts = rows.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
    values = _distinct_values(rows.select(*table.columns)).withColumn(
        "distinct_count", lit(1)
    )
    sum_cols = ("row_count", "null_count", "empty_count", "distinct_count")
    return (
        union_all([counts, values])
        .groupBy("column_name")
        .agg(
            *(total(name).alias(name) for name in sum_cols),
            F.max("max_length").alias("max_length"),
        )
    )


def _distinct_values(rows: DataFrame) -> DataFrame:
    """Return one `column_name` row per distinct value of each column. Triggers two Spark jobs.

    Spark sizes partitions by compressed bytes, so one can hold millions of short values. Each
    column is therefore repartitioned to about `VALUES_PER_TASK` rows per task. Frequent values are
    shuffled only once to avoid skew. Which values are treated as frequent does not affect the
    result.
    """
    # Spark would run the union as a single task if every branch had only one partition.
    num_partitions = max(rows.count() // VALUES_PER_TASK + 1, 2)
    freq_items = rows.freqItems(rows.columns, FREQUENT_SHARE).toDF(*rows.columns)
    freq_items = materialize(freq_items, "frequent-values")

    def deduplicate_column(name: str) -> DataFrame:
        frequent = freq_items.select(explode(name).alias(name))
        infrequent = rows.select(name).join(broadcast(frequent), name, "left_anti")
        values = infrequent.union(frequent).where(col(name).isNotNull())
        return (
            values.repartition(num_partitions, name)
            .distinct()
            .select(lit(name).alias("column_name"))
        )

    return union_all(map(deduplicate_column, rows.columns))


def conflicting_level_records(raw_levels: DataFrame) -> DataFrame:
    """Find keys with conflicting raw levels, where record order alone determines the level."""
    return (
        raw_levels.where(has_key(USER_LEVEL) & col("level").isNotNull())
        .groupBy(*USER_LEVEL.key)
        .agg(
            count("*").alias("row_count"),
            F.min("level").alias("lowest_level"),
            F.max("level").alias("highest_level"),
            max_by("level", "seq").alias("last_level"),
        )
        .where(col("lowest_level") < col("highest_level"))
    )


def ids_on_multiple_days(trusted: Mapping[Table, DataFrame]) -> DataFrame:
    """Find ids with trusted rows on multiple days, which the snapshots count more than once."""
    # An id has at most one trusted row per day, so the number of days bounds each window partition.
    day_count = count("*").over(Window.partitionBy("id"))
    duplicate_ids = {
        table: df.withColumn("day_count", day_count)
        .where("day_count > 1")
        .groupBy("id", "day_count")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            count_distinct("user_id").alias("user_count"),
        )
        for table, df in trusted.items()
    }
    return union_tables(duplicate_ids)


def users_missing_from_roster(
    roster: DataFrame, trusted: Mapping[Table, DataFrame]
) -> DataFrame:
    """Find users with trusted rows but no roster entry. The dimension and snapshot exclude them."""
    counts = [
        count_if(col("table_name") == t.name).alias(
            f"{t.name.removeprefix('user_')}_rows"
        )
        for t in trusted
    ]
    active_users = (
        _select_and_union(trusted, "user_id", "event_timestamp")
        .groupBy("user_id")
        .agg(
            *counts,
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    return active_users.join(roster.select("user_id"), "user_id", "left_anti")


def reconcile_layers(
    roster: DataFrame, transactions: DataFrame, levels: DataFrame
) -> DataFrame:
    """Count the trusted transactions that reach each curated table, per day and kind.

    The fact table drops rows whose id recurs on a later day, the snapshot excludes users missing
    from the roster, and the stats exclude users without a level and count the rest once per
    jurisdiction.
    """
    user_jurisdictions = levels.groupBy(
        col("user_id").alias("holder"), "jurisdiction"
    ).agg(F.min("event_date").alias("since"))
    last_day = F.max("date").over(Window.partitionBy("id", "kind"))
    counts = (
        transactions.withColumn("is_last", col("date") == last_day)
        .groupBy("user_id", "date", "kind")
        .agg(count("*").alias("count"), count_if("is_last").alias("in_fact"))
    )
    row_count = col("count")
    jurisdiction_count = col("jurisdictions")
    return (
        counts.join(
            user_jurisdictions, expr("user_id = holder AND date >= since"), "left"
        )
        .groupBy(*counts.columns)
        .agg(count("jurisdiction").alias("jurisdictions"))
        .join(roster.select("user_id", lit(True).alias("listed")), "user_id", "left")
        .groupBy("date", "kind")
        .agg(
            total(row_count).alias("trusted_rows"),
            total("in_fact").alias("in_fact"),
            total(when(col("listed"), row_count)).alias("in_snapshot"),
            total(when(jurisdiction_count == 0, row_count)).alias("without_level"),
            total(row_count * jurisdiction_count).alias("in_stats"),
        )
    )


def _select_and_union(dfs: Mapping[Table, DataFrame], *columns: str) -> DataFrame:
    return union_tables({table: df.select(*columns) for table, df in dfs.items()})


def _day_expr(table: Table) -> str:
    return f"CAST({table.day_column or 'NULL'} AS DATE) AS day"


def _with_day_label(rows: DataFrame) -> DataFrame:
    """Cast `day` to a string, using `all` for undated tables."""
    return rows.withColumn("day", coalesce(col("day").cast("string"), lit("all")))
