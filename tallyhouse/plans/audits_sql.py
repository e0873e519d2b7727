"""DuckDB reference SQL for the audit queries."""

from tallyhouse.analytics.integrity import ROW_RULES
from tallyhouse.plans.model_sql import build_extracts_query
from tallyhouse.sources.extracts import EXTRACT_NAMES
from tallyhouse.tables import STAR_SCHEMA, TEXT, Table

PROFILE_RAW_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(value) AS null_count, count(*) FILTER (size = 0) AS empty_count,
        count(DISTINCT value) AS distinct_count, max(size)::INT AS max_length
    FROM (
        SELECT {column} AS value, {f"length({column})" if dtype == TEXT else "NULL::INT"} AS size
        FROM {extract_name})
    """
    for table, extract_name in EXTRACT_NAMES.items()
    for column, dtype in table.columns.items()
)

LATE_ARRIVAL_PROFILE = build_extracts_query("""
    SELECT table_name, delay_days, count(*) AS row_count, count(DISTINCT event_date) AS event_days,
        max(share) AS cumulative_share
    FROM (
        SELECT table_name, event_timestamp::DATE AS event_date,
            (batch_date - event_date)::INT AS delay_days,
            cume_dist() OVER (PARTITION BY table_name ORDER BY delay_days) AS share
        FROM raw_rows WHERE event_timestamp IS NOT NULL)
    GROUP BY ALL
""")

CONFLICTING_LEVEL_RECORDS = """
    SELECT user_id, jurisdiction, event_timestamp, count(*) AS row_count,
        min(level) AS lowest_level, max(level) AS highest_level, arg_max(level, seq) AS last_level
    FROM raw_user_levels
    WHERE user_id <> '' AND jurisdiction <> '' AND level IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT level) > 1
"""

UNUSUAL_DAILY_VOLUMES = build_extracts_query("""
    WITH counts AS (
        SELECT table_name, event_date, count(seq) AS row_count
        FROM (
            SELECT table_name, unnest(generate_series(
                min(event_date), (SELECT max(event_date) FROM trusted_rows), INTERVAL 1 DAY
            ))::DATE AS event_date
            FROM trusted_rows GROUP BY table_name)
        LEFT JOIN trusted_rows USING (table_name, event_date)
        GROUP BY ALL),
    looking_back AS (
        SELECT day.*, earlier.row_count AS earlier_rows
        FROM counts day JOIN counts earlier ON earlier.table_name = day.table_name
            AND earlier.event_date < day.event_date AND earlier.row_count > 0
        QUALIFY row_number() OVER (
            PARTITION BY day.table_name, day.event_date ORDER BY earlier.event_date DESC) <= 14),
    steadiness AS (
        SELECT day.table_name, day.event_date, count(*) AS steady_days
        FROM counts day JOIN counts earlier ON earlier.table_name = day.table_name
        WHERE day.row_count > 0 AND earlier.row_count > 0
            AND day.event_date - earlier.event_date BETWEEN 0 AND 13
        GROUP BY ALL)
    SELECT *,
        CASE
            WHEN row_count = 0 THEN 'missing' WHEN row_count < usual_rows THEN 'low' ELSE 'high'
        END AS verdict
    FROM (
        SELECT table_name, event_date, row_count, median(earlier_rows) AS usual_rows
        FROM looking_back GROUP BY ALL)
    ASOF JOIN steadiness USING (table_name, event_date)
    WHERE row_count * 3 < usual_rows OR row_count > usual_rows * 3
""")

IDS_ON_SEVERAL_DAYS = build_extracts_query("""
    SELECT table_name, id, count(DISTINCT event_date) AS day_count, min(event_date) AS first_date,
        max(event_date) AS last_date, count(DISTINCT user_id) AS user_count
    FROM trusted_rows WHERE table_name <> 'user_level' GROUP BY ALL HAVING day_count > 1
""")

USERS_MISSING_FROM_ROSTER = build_extracts_query("""
    SELECT user_id, count(*) FILTER (table_name = 'event') AS event_rows,
        count(*) FILTER (table_name = 'deposit') AS deposit_rows,
        count(*) FILTER (table_name = 'withdrawal') AS withdrawal_rows,
        count(*) FILTER (table_name = 'user_level') AS level_rows,
        min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
    FROM trusted_rows ANTI JOIN raw_users USING (user_id) GROUP BY user_id
""")

RECONCILE_LAYERS = build_extracts_query("""
    SELECT event_date AS date, kind, count(*) AS trusted_rows, count(f.seq) AS in_fact,
        count(r.user_id) AS in_snapshot, count(*) - count(copies) AS without_level,
        coalesce(sum(copies), 0)::BIGINT AS in_stats
    FROM transactions t
    LEFT JOIN (SELECT kind, seq FROM facts) f USING (kind, seq)
    LEFT JOIN (SELECT kind, seq, count(*) AS copies FROM levelled GROUP BY ALL) USING (kind, seq)
    LEFT JOIN (SELECT user_id FROM roster) r ON r.user_id = t.user_id
    GROUP BY ALL
""")


def _rule_counts_sql(table: Table) -> str:
    required = (
        f"{name}::VARCHAR <> ''" for name in table.columns if name not in table.optional
    )
    rules = {"required_values": " AND ".join(required), **ROW_RULES.get(table, {})}
    pass_count_exprs = {
        name: f"count(*) FILTER ({rule})" for name, rule in rules.items()
    }
    pass_count_exprs["unique_key"] = f"count(DISTINCT ({', '.join(table.key)}))"
    return " UNION ALL ".join(f"""
        SELECT '{table.name}' AS table_name, '{name}' AS rule, count(*) AS rows_checked,
            count(*) - {count_expr} AS violations
        FROM {table.name}
        """ for name, count_expr in pass_count_exprs.items())


CHECK_STAR_SCHEMA = build_extracts_query(f"""
    {" UNION ALL ".join(map(_rule_counts_sql, STAR_SCHEMA))}
    UNION ALL
    SELECT 'dim_user_jurisdiction', 'matches_level_history', count(*),
        count(*) FILTER (current_level IS DISTINCT FROM level)
    FROM dim_user_jurisdiction FULL JOIN (
        FROM user_level
        QUALIFY event_date = max(event_date) OVER (PARTITION BY user_id, jurisdiction)
    ) USING (user_id, jurisdiction)
""")


def _rows_as_text_sql(table: Table) -> str:
    return f"""
        SELECT '{table.name}' AS table_name, {table.day_column or "'all'"}::VARCHAR AS day,
            [{", ".join(f"{name}::VARCHAR" for name in table.key)}] AS row_key,
            [{", ".join(f"{name}::VARCHAR" for name in table.columns)}] AS content
        FROM {table.name}
    """


_STAR_ROWS = " UNION ALL ".join(map(_rows_as_text_sql, STAR_SCHEMA))

LATE_ROW_DRIFT = f"""
    WITH on_time AS ({build_extracts_query(_STAR_ROWS, "batch_date <= event_date")}),
        complete AS ({build_extracts_query(_STAR_ROWS)})
    SELECT table_name, day, count(*) FILTER (gone.content IS NULL) AS inserts,
        count(*) FILTER (gone.content IS NOT NULL AND come.content IS NOT NULL) AS updates,
        count(*) FILTER (come.content IS NULL) AS deletes
    FROM (FROM on_time EXCEPT FROM complete) gone
    FULL JOIN (FROM complete EXCEPT FROM on_time) come USING (table_name, day, row_key)
    GROUP BY ALL
"""
