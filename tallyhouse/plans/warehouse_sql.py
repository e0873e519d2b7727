"""DuckDB reference queries that define the expected output of each warehouse build query."""

from tallyhouse.plans.model_sql import (
    COVERED_PERIOD,
    cast_to_double,
    build_extracts_query,
)

DEPOSIT_ROWS = f"""
    SELECT id, event_timestamp, user_id, {cast_to_double("amount")} AS amount, currency, tx_status
    FROM deposit
"""
WITHDRAWAL_ROWS = f"""
    SELECT id, event_timestamp, user_id, {cast_to_double("amount")} AS amount, interface, currency,
        tx_status
    FROM withdrawal
"""
LEVEL_ROWS = "SELECT user_id, jurisdiction, level, event_timestamp FROM user_level"
SNAPSHOT_ROWS = "SELECT * FROM user_daily_snapshot"
STATS_ROWS = f"""
    SELECT * REPLACE (
        {cast_to_double("total_withdrawal_amount")} AS total_withdrawal_amount,
        {cast_to_double("total_deposit_amount")} AS total_deposit_amount)
    FROM daily_stats
"""
CONTROL_TOTALS = f"""
    SELECT table_name, coalesce(day::VARCHAR, 'all') AS day, count(*) AS row_count,
        {cast_to_double("coalesce(sum(value), 0)")} AS total
    FROM (
        SELECT 'deposit' AS table_name, event_date AS day, amount AS value FROM deposit
        UNION ALL SELECT 'withdrawal', event_date, amount FROM withdrawal
        UNION ALL SELECT 'user_level', event_date, level FROM user_level
        UNION ALL SELECT 'user_daily_snapshot', date, qty_deposits + qty_withdrawals + qty_logins
            FROM user_daily_snapshot
        UNION ALL SELECT 'daily_stats', date, total_deposit_amount + total_withdrawal_amount
            FROM daily_stats
        UNION ALL SELECT 'dim_user', NULL, (last_login IS NOT NULL)::INT FROM dim_user
        UNION ALL SELECT 'dim_user_jurisdiction', NULL, current_level FROM dim_user_jurisdiction)
    GROUP BY ALL
"""
DAY_INCREMENT = """
    SELECT r.user_id, max(e.event_timestamp) AS last_login
    FROM roster r LEFT JOIN trusted_event e ON e.user_id = r.user_id AND event_date = DATE '{day}'
    WHERE event_name = 'login' OR event_name IS NULL
    GROUP BY r.user_id
"""

LOAD_DIM_USER = build_extracts_query("SELECT * FROM dim_user")
LOAD_DIM_USER_JURISDICTION = build_extracts_query("SELECT * FROM dim_user_jurisdiction")
LOAD_FACT_DEPOSIT = build_extracts_query(DEPOSIT_ROWS)
LOAD_FACT_WITHDRAWAL = build_extracts_query(WITHDRAWAL_ROWS)
LOAD_FACT_USER_LEVEL = build_extracts_query(LEVEL_ROWS)
LOAD_FACT_USER_DAILY_SNAPSHOT = build_extracts_query(SNAPSHOT_ROWS)
LOAD_FACT_DAILY_STATS = DAILY_STATS = build_extracts_query(STATS_ROWS)
DIM_USER_DAY_INCREMENT = build_extracts_query(DAY_INCREMENT.format(day="2023-01-01"))
BACKFILL_WAREHOUSE = build_extracts_query(CONTROL_TOTALS, COVERED_PERIOD)
LOAD_DAY = build_extracts_query(CONTROL_TOTALS, "event_date <= DATE '2023-01-01'")

RESTATE_LATE_BATCH = f"""
    WITH earlier AS ({build_extracts_query("FROM daily_stats", "batch_date <= DATE '2023-01-02'")}),
        later AS ({build_extracts_query("FROM daily_stats", "batch_date <= DATE '2023-01-03'")})
    SELECT date, currency, level, jurisdiction,
        CASE
            WHEN gone.total_active_users IS NULL THEN 'insert'
            WHEN come.total_active_users IS NULL THEN 'delete'
            ELSE 'update'
        END AS change,
        come.total_active_users, come.total_distinct_withdrawal_users,
        come.total_distinct_deposit_users,
        {cast_to_double("come.total_withdrawal_amount")} AS total_withdrawal_amount,
        {cast_to_double("come.total_deposit_amount")} AS total_deposit_amount
    FROM (FROM earlier EXCEPT FROM later) gone
    FULL JOIN (FROM later EXCEPT FROM earlier) come USING (date, currency, level, jurisdiction)
"""

APPLY_LATE_BATCH = f"""
    WITH logged_in AS (
        FROM ({build_extracts_query("FROM dim_user", "batch_date <= DATE '2023-01-02'")})
        UNION ALL FROM ({build_extracts_query("FROM dim_user", "batch_date <= DATE '2023-01-03'")}))
    SELECT * REPLACE (
        CASE table_name
            WHEN 'dim_user'
            THEN (SELECT count(DISTINCT user_id) FROM logged_in WHERE last_login IS NOT NULL)
            ELSE total
        END AS total)
    FROM ({build_extracts_query(CONTROL_TOTALS, "batch_date <= DATE '2023-01-03'")})
"""

TRANSACTION_CHANGE_FEED = f"""
    WITH copies AS (
        FROM (
            SELECT 'deposit' AS kind, * FROM raw_deposits
            UNION ALL BY NAME SELECT 'withdrawal' AS kind, * FROM raw_withdrawals)
        WHERE id IS NOT NULL AND event_timestamp IS NOT NULL),
    batches AS (SELECT DISTINCT kind, id, batch_date AS after FROM copies),
    trusted AS (
        FROM batches JOIN copies USING (kind, id) WHERE batch_date <= after
        QUALIFY seq = max(seq) OVER (PARTITION BY kind, id, after, event_timestamp::DATE)
            AND user_id <> '' AND currency <> '' AND tx_status <> ''
            AND (kind = 'deposit' OR interface <> '')),
    facts AS (
        SELECT kind, id, after, date_trunc('second', t.event_timestamp) AS event_timestamp, user_id,
            amount, interface, currency, tx_status
        FROM trusted t
        QUALIFY t.event_timestamp = max(t.event_timestamp) OVER (PARTITION BY kind, id, after)),
    states AS (
        SELECT *, CASE WHEN user_id IS NOT NULL THEN
            [event_timestamp::VARCHAR, user_id, amount::VARCHAR, interface, currency, tx_status]
        END AS state
        FROM batches LEFT JOIN facts USING (kind, id, after))
    SELECT kind, id, after AS batch_date,
        CASE WHEN state IS NULL THEN 'delete' WHEN old IS NULL THEN 'insert' ELSE 'update' END
            AS change,
        event_timestamp, user_id, {cast_to_double("amount")} AS amount, interface, currency, tx_status
    FROM (SELECT *, lag(state) OVER (PARTITION BY kind, id ORDER BY after) AS old FROM states)
    WHERE state IS DISTINCT FROM old
"""

EXPORT_CURATED_CSV = LOAD_FACT_WITHDRAWAL

DENSE_USER_DAILY_SNAPSHOT = build_extracts_query("""
    SELECT user_id, date, coalesce(qty_deposits, 0) AS qty_deposits,
        coalesce(qty_withdrawals, 0) AS qty_withdrawals, coalesce(qty_logins, 0) AS qty_logins,
        coalesce(is_active, false) AS is_active
    FROM (SELECT user_id, DATE '2023-01-01' + unnest(range(31))::INT AS date FROM roster)
    LEFT JOIN user_daily_snapshot USING (user_id, date)
""")

BUILD_DIM_CURRENCY = build_extracts_query("""
    SELECT currency, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
        count(*) FILTER (kind = 'deposit') AS deposit_count,
        count(*) FILTER (kind = 'withdrawal') AS withdrawal_count,
        count(DISTINCT user_id) AS user_count
    FROM facts GROUP BY currency
""")

BUILD_DIM_JURISDICTION = build_extracts_query("""
    SELECT jurisdiction, min(event_timestamp) AS first_seen, count(DISTINCT user_id) AS user_count,
        count(DISTINCT user_id) FILTER (jurisdictions > 1) AS shared_users,
        min(current_level) AS lowest_level, max(current_level) AS highest_level
    FROM trusted_level
    JOIN dim_user_jurisdiction USING (user_id, jurisdiction)
    JOIN (
        SELECT user_id, count(DISTINCT jurisdiction) AS jurisdictions
        FROM trusted_level GROUP BY user_id) USING (user_id)
    GROUP BY jurisdiction
""")

BUILD_DIM_DATE = build_extracts_query("""
    SELECT date, date_trunc('week', date)::DATE AS week_start,
        date_trunc('month', date)::DATE AS month_start,
        date_trunc('quarter', date)::DATE AS quarter_start, isodow(date)::INT AS iso_weekday,
        day(date + 1) = 1 AS is_month_end, count(*) FILTER (kind = 'deposit') AS deposit_count,
        count(*) FILTER (kind = 'withdrawal') AS withdrawal_count
    FROM (
        SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE date
        FROM facts)
    LEFT JOIN facts ON event_date = date
    GROUP BY date
""")

USER_PROFILE_WIDE = build_extracts_query("""
    SELECT user_id, last_login,
        (SELECT count(*) FROM logins WHERE user_id = u.user_id) AS qty_logins,
        (SELECT count(*) FROM deposit WHERE user_id = u.user_id) AS qty_deposits,
        (SELECT count(*) FROM withdrawal WHERE user_id = u.user_id) AS qty_withdrawals,
        (SELECT min(event_timestamp) FROM deposit WHERE user_id = u.user_id) AS first_deposit,
        (SELECT currency FROM facts WHERE user_id = u.user_id
         GROUP BY currency ORDER BY count(*) DESC, currency LIMIT 1) AS main_currency,
        (SELECT count(*) FROM dim_user_jurisdiction WHERE user_id = u.user_id)
            AS jurisdiction_count,
        (SELECT max(current_level) FROM dim_user_jurisdiction WHERE user_id = u.user_id)
            AS highest_level
    FROM dim_user u
""")
