"""DuckDB reference queries that define the expected output of each report."""

from tallyhouse.plans.model_sql import cast_to_double, build_extracts_query

_DEPOSITED = "coalesce(sum(amount) FILTER (kind = 'deposit'), 0)"
_WITHDRAWN = "coalesce(sum(amount) FILTER (kind = 'withdrawal'), 0)"
_MONTH = "date_trunc('month', event_date)::DATE"
_RUNS = """
    SELECT user_id, jurisdiction, level, min(event_date) AS valid_from
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY user_id, jurisdiction ORDER BY event_date)
            - row_number() OVER (PARTITION BY user_id, jurisdiction, level ORDER BY event_date)
            AS run
        FROM user_level)
    GROUP BY user_id, jurisdiction, level, run
"""

LEVEL_AS_OF_DAY = build_extracts_query("""
    SELECT DISTINCT ON (user_id, jurisdiction) user_id, jurisdiction, level, event_timestamp
    FROM user_level WHERE event_date <= DATE '2023-01-01' ORDER BY event_date DESC
""")

LEVEL_VALIDITY_INTERVALS = build_extracts_query(f"""
    SELECT user_id, jurisdiction, valid_from,
        lead(valid_from) OVER (PARTITION BY user_id, jurisdiction ORDER BY valid_from) AS valid_to,
        level
    FROM ({_RUNS})
""")

LEVEL_TRANSITIONS = build_extracts_query(f"""
    SELECT date_trunc('month', valid_from)::DATE AS month, jurisdiction, from_level,
        level AS to_level, count(*) AS transitions, count(DISTINCT user_id) AS user_count,
        sum(days_held)::DOUBLE / count(*) AS mean_days_held
    FROM (
        SELECT *, lag(level) OVER w AS from_level, valid_from - lag(valid_from) OVER w AS days_held
        FROM ({_RUNS}) WINDOW w AS (PARTITION BY user_id, jurisdiction ORDER BY valid_from))
    WHERE from_level IS NOT NULL
    GROUP BY ALL
""")

TRANSACTIONS_WITH_LEVEL = build_extracts_query(f"""
    SELECT kind, id, event_date AS date, jurisdiction, level, user_id, currency,
        {cast_to_double("amount")} AS amount
    FROM levelled
""")

SEGMENT_ACTIVE_USERS = build_extracts_query("""
    SELECT event_date AS date, level, jurisdiction, count(DISTINCT user_id) AS total_active_users,
        count(DISTINCT user_id) FILTER (kind = 'deposit') AS deposit_users,
        count(DISTINCT user_id) FILTER (kind = 'withdrawal') AS withdrawal_users
    FROM levelled GROUP BY ALL
""")

SEGMENT_POPULATION_BY_DAY = build_extracts_query("""
    SELECT date, level, jurisdiction, count(*) AS user_count
    FROM (
        SELECT day::DATE AS date, user_id, jurisdiction, arg_max(level, event_date) AS level
        FROM generate_series(DATE '2020-01-01', DATE '2023-08-23', INTERVAL 1 DAY) calendar(day)
        JOIN user_level ON event_date <= day
        GROUP BY ALL)
    GROUP BY ALL
""")

MONTHLY_STATS_ROLLUP = build_extracts_query(f"""
    SELECT grain, {_MONTH} AS month, currency, jurisdiction, level,
        count(DISTINCT user_id) AS user_count, {cast_to_double(_DEPOSITED)} AS deposit_amount,
        {cast_to_double(_WITHDRAWN)} AS withdrawal_amount
    FROM (
        SELECT 'level' AS grain, * FROM levelled
        UNION SELECT 'jurisdiction', * REPLACE (NULL AS level) FROM levelled
        UNION SELECT 'currency', * REPLACE (NULL AS level, NULL AS jurisdiction) FROM levelled)
    GROUP BY ALL
""")

CURRENCY_TOTALS_BY_DAY = build_extracts_query(f"""
    SELECT event_date AS date, currency, count(*) FILTER (kind = 'deposit') AS deposit_count,
        count(*) FILTER (kind = 'withdrawal') AS withdrawal_count,
        {cast_to_double(_DEPOSITED)} AS deposit_amount, {cast_to_double(_WITHDRAWN)} AS withdrawal_amount,
        {cast_to_double(f"{_DEPOSITED} - {_WITHDRAWN}")} AS net_amount
    FROM facts GROUP BY ALL
""")

RUNNING_NET_FLOW = build_extracts_query(f"""
    SELECT user_id, currency, date, {cast_to_double("net")} AS net_amount,
        {cast_to_double("sum(net) OVER (PARTITION BY user_id, currency ORDER BY date)")} AS running_amount
    FROM (
        SELECT user_id, currency, event_date AS date, {_DEPOSITED} - {_WITHDRAWN} AS net
        FROM facts GROUP BY ALL)
""")

TOP_DEPOSITORS = build_extracts_query(f"""
    SELECT month, currency,
        row_number() OVER (PARTITION BY month, currency ORDER BY paid DESC, user_id)::INT
            AS position,
        user_id, {cast_to_double("paid")} AS total_amount, qty_deposits
    FROM (
        SELECT {_MONTH} AS month, currency, user_id, {_DEPOSITED} AS paid, count(*) AS qty_deposits
        FROM deposit GROUP BY ALL)
    QUALIFY position <= 10
""")

WITHDRAWAL_STATUS_BY_INTERFACE = build_extracts_query(f"""
    SELECT *, withdrawal_count / sum(withdrawal_count) OVER (PARTITION BY month, interface) AS share
    FROM (
        SELECT {_MONTH} AS month, interface, tx_status, count(*) AS withdrawal_count,
            count(DISTINCT user_id) AS user_count
        FROM withdrawal GROUP BY ALL)
""")

LAST_LOGIN_BEFORE_WITHDRAWAL = build_extracts_query("""
    SELECT DISTINCT ON (w.id) w.id, w.user_id, w.event_timestamp, l.event_timestamp AS login_time,
        l.event_name AS login_name,
        date_diff('second', l.event_timestamp, w.event_timestamp) AS seconds_since_login
    FROM withdrawal w
    LEFT JOIN logins l ON l.user_id = w.user_id AND l.event_timestamp <= w.event_timestamp
    ORDER BY l.event_timestamp DESC, l.seq DESC
""")

FREQUENT_DEPOSITOR_SINCE = build_extracts_query("""
    SELECT user_id, min(event_timestamp) AS first_deposit,
        list(event_timestamp ORDER BY event_timestamp)[6] AS sixth_deposit, count(*) AS qty_deposits
    FROM deposit GROUP BY user_id HAVING qty_deposits > 5
""")

ROLLING_ACTIVE_USERS = build_extracts_query("""
    SELECT d.date, count(DISTINCT user_id) FILTER (s.date = d.date) AS users_1d,
        count(DISTINCT user_id) FILTER (s.date > d.date - 7) AS users_7d,
        count(DISTINCT user_id) AS users_30d
    FROM (SELECT DISTINCT date FROM user_daily_snapshot) d
    JOIN user_daily_snapshot s ON s.date BETWEEN d.date - 29 AND d.date
    GROUP BY d.date
""")

DEPOSIT_COHORT_RETENTION = build_extracts_query(f"""
    SELECT cohort_month, date_diff('month', cohort_month, {_MONTH})::INT AS months_since,
        cohort_users, count(DISTINCT user_id) AS active_users,
        count(DISTINCT user_id) / cohort_users AS retention
    FROM facts JOIN (
        SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
        FROM (SELECT user_id, min({_MONTH}) AS cohort_month FROM deposit GROUP BY user_id)
    ) USING (user_id)
    WHERE event_date >= cohort_month
    GROUP BY cohort_month, months_since, cohort_users
""")

LOGIN_TO_DEPOSIT_FUNNEL = build_extracts_query("""
    SELECT date_trunc('month', first_login)::DATE AS month, count(*) AS login_users,
        count(converted) AS deposit_users,
        count(*) FILTER (EXISTS (
            FROM withdrawal WHERE user_id = c.user_id
            AND event_timestamp BETWEEN converted AND converted + INTERVAL 30 DAY))
            AS withdrawal_users
    FROM (
        SELECT *, (
            SELECT min(event_timestamp) FROM deposit WHERE user_id = f.user_id
            AND event_timestamp BETWEEN first_login AND first_login + INTERVAL 7 DAY) AS converted
        FROM (
            SELECT user_id, min(event_timestamp) AS first_login
            FROM logins SEMI JOIN roster USING (user_id) GROUP BY user_id) f) c
    GROUP BY month
""")
