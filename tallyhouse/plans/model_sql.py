"""DuckDB reference implementation of the warehouse, used to verify the Spark plans independently.

The SQL here and in the other `_sql` modules is deliberately naive: it ranks, joins and counts
exactly as the business rules specify and is not optimized for scale. Only the tests run it.
"""

from __future__ import annotations

_EXTRACT_CTES = """
all_users AS (SELECT NULL::BIGINT AS seq, user_id FROM raw_users),
all_events AS (SELECT * FROM raw_events),
all_deposits AS (SELECT *, true AS amount_ok FROM raw_deposits),
all_withdrawals AS (SELECT *, true AS amount_ok FROM raw_withdrawals),
all_levels AS (SELECT * FROM raw_user_levels)
"""

_LINE_CTES = r"""
split_lines AS (
    SELECT seq, table_name, line,
        [CASE WHEN v NOT IN ('', 'NA', 'NULL', 'NaN') THEN v END
         FOR v IN [CASE WHEN q LIKE '"%' THEN replace(q[2:-2], '""', '"') ELSE q END
                   FOR q IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]] AS f
    FROM landing_lines
    WHERE line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n][^,\r\n]*)?,)*')
),
text_records AS (
    SELECT seq, table_name, f[1] AS user_id
    FROM split_lines WHERE table_name = 'user_id' AND len(f) = 1
    UNION ALL BY NAME
    SELECT seq, table_name, f[1] AS id, f[2] AS event_timestamp, f[3] AS user_id, f[4] AS event_name
    FROM split_lines WHERE table_name = 'event' AND len(f) = 4
    UNION ALL BY NAME
    SELECT seq, table_name, f[1] AS id, f[2] AS event_timestamp, f[3] AS user_id, f[4] AS amount,
        f[5] AS currency, f[6] AS tx_status
    FROM split_lines WHERE table_name = 'deposit' AND len(f) = 6
    UNION ALL BY NAME
    SELECT seq, table_name, f[1] AS id, f[2] AS event_timestamp, f[3] AS user_id, f[4] AS amount,
        f[5] AS interface, f[6] AS currency, f[7] AS tx_status
    FROM split_lines WHERE table_name = 'withdrawal' AND len(f) = 7
    UNION ALL BY NAME
    SELECT seq, table_name, f[1] AS user_id, f[2] AS jurisdiction, f[3] AS level,
        f[4] AS event_timestamp
    FROM split_lines WHERE table_name = 'user_level' AND len(f) = 4
),
parsed_records AS (
    SELECT * EXCLUDE (id, event_timestamp, amount, level), r.amount AS amount_text,
        CASE WHEN regexp_full_match(r.id, '[+-]?\d+') THEN TRY_CAST(r.id AS BIGINT) END AS id,
        CASE WHEN regexp_full_match(r.level, '[+-]?\d+') THEN TRY_CAST(r.level AS INT) END AS level,
        CASE WHEN regexp_full_match(r.amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(r.amount AS DECIMAL(28, 8)) END AS amount,
        CASE WHEN regexp_full_match(r.event_timestamp,
                '(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4})'
                || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d(:\d\d)?)?)?')
                AND r.event_timestamp[:10] NOT LIKE '%0000%'
            THEN try_strptime(r.event_timestamp[:10], ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d'])::DATE
                + coalesce(
                    TRY_CAST(regexp_extract(r.event_timestamp[12:], '^[\d:.]{8,15}') AS TIME),
                    TIME '00:00:00')
            END AS event_timestamp
    FROM text_records r
),
typed_records AS (
    SELECT *, amount IS NOT NULL OR amount_text IS NULL AS amount_ok FROM parsed_records
),
all_users AS (SELECT * FROM typed_records WHERE table_name = 'user_id'),
all_events AS (SELECT * FROM typed_records WHERE table_name = 'event'),
all_deposits AS (SELECT * FROM typed_records WHERE table_name = 'deposit'),
all_withdrawals AS (SELECT * FROM typed_records WHERE table_name = 'withdrawal'),
all_levels AS (SELECT * FROM typed_records WHERE table_name = 'user_level')
"""

_MODEL_CTES = """
roster AS (SELECT user_id, max(seq) AS seq FROM all_users WHERE user_id <> '' GROUP BY user_id),
trusted_event AS (
    SELECT seq, id, date_trunc('second', r.event_timestamp) AS event_timestamp, user_id, event_name,
        r.event_timestamp::DATE AS event_date
    FROM all_events r WHERE id IS NOT NULL AND event_date IS NOT NULL AND ({loaded})
    QUALIFY seq = max(seq) OVER (PARTITION BY id, event_date) AND user_id <> '' AND event_name <> ''
),
trusted_deposit AS (
    SELECT seq, id, date_trunc('second', r.event_timestamp) AS event_timestamp, user_id, amount,
        currency, tx_status, r.event_timestamp::DATE AS event_date
    FROM all_deposits r WHERE id IS NOT NULL AND event_date IS NOT NULL AND ({loaded})
    QUALIFY seq = max(seq) OVER (PARTITION BY id, event_date)
        AND user_id <> '' AND amount_ok AND currency <> '' AND tx_status <> ''
),
trusted_withdrawal AS (
    SELECT seq, id, date_trunc('second', r.event_timestamp) AS event_timestamp, user_id, amount,
        interface, currency, tx_status, r.event_timestamp::DATE AS event_date
    FROM all_withdrawals r WHERE id IS NOT NULL AND event_date IS NOT NULL AND ({loaded})
    QUALIFY seq = max(seq) OVER (PARTITION BY id, event_date)
        AND user_id <> '' AND amount_ok AND interface <> '' AND currency <> '' AND tx_status <> ''
),
trusted_level AS (
    SELECT seq, user_id, jurisdiction, level,
        date_trunc('second', r.event_timestamp) AS event_timestamp,
        r.event_timestamp::DATE AS event_date
    FROM all_levels r
    WHERE user_id <> '' AND jurisdiction <> '' AND event_date IS NOT NULL AND ({loaded})
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id, jurisdiction, r.event_timestamp)
        AND level IS NOT NULL
),
trusted_rows AS (
    SELECT 'event' AS table_name, * FROM trusted_event
    UNION ALL BY NAME SELECT 'deposit' AS table_name, * FROM trusted_deposit
    UNION ALL BY NAME SELECT 'withdrawal' AS table_name, * FROM trusted_withdrawal
    UNION ALL BY NAME SELECT 'user_level' AS table_name, * FROM trusted_level
),
raw_rows AS (
    SELECT 'event' AS table_name, * FROM raw_events
    UNION ALL BY NAME SELECT 'deposit' AS table_name, * FROM raw_deposits
    UNION ALL BY NAME SELECT 'withdrawal' AS table_name, * FROM raw_withdrawals
    UNION ALL BY NAME SELECT 'user_level' AS table_name, * FROM raw_user_levels
),
logins AS (SELECT * FROM trusted_event WHERE event_name IN ('login', '2falogin', 'login_api')),
transactions AS (
    SELECT 'deposit' AS kind, * FROM trusted_deposit
    UNION ALL BY NAME SELECT 'withdrawal' AS kind, * FROM trusted_withdrawal
),
facts AS (
    SELECT * FROM transactions QUALIFY event_date = max(event_date) OVER (PARTITION BY kind, id)
),
deposit AS (SELECT * FROM facts WHERE kind = 'deposit'),
withdrawal AS (SELECT * FROM facts WHERE kind = 'withdrawal'),
user_level AS (
    SELECT * FROM trusted_level
    QUALIFY row_number() OVER (
        PARTITION BY user_id, jurisdiction, event_date ORDER BY event_timestamp DESC, seq DESC) = 1
),
dim_user AS (
    SELECT r.user_id, max(e.event_timestamp) AS last_login
    FROM roster r LEFT JOIN trusted_event e ON e.user_id = r.user_id AND e.event_name = 'login'
    GROUP BY r.user_id
),
dim_user_jurisdiction AS (
    SELECT user_id, jurisdiction, arg_max(level, event_date) AS current_level
    FROM user_level GROUP BY ALL
),
user_daily_snapshot AS (
    SELECT user_id, event_date AS date,
        count(*) FILTER (kind = 'deposit') AS qty_deposits,
        count(*) FILTER (kind = 'withdrawal') AS qty_withdrawals,
        count(*) FILTER (kind = 'login') AS qty_logins,
        bool_or(kind <> 'login') AS is_active
    FROM (
        SELECT kind, user_id, event_date FROM transactions
        UNION ALL SELECT 'login', user_id, event_date FROM logins)
    WHERE user_id IN (SELECT user_id FROM roster)
    GROUP BY ALL
),
levelled AS (
    SELECT t.*, l.jurisdiction, l.level
    FROM transactions t JOIN user_level l ON l.user_id = t.user_id AND l.event_date <= t.event_date
    QUALIFY l.event_date = max(l.event_date) OVER (
        PARTITION BY t.kind, t.id, t.event_date, l.jurisdiction)
),
daily_stats AS (
    SELECT event_date AS date, currency, level, jurisdiction, total_active_users,
        count(DISTINCT user_id) FILTER (kind = 'withdrawal') AS total_distinct_withdrawal_users,
        count(DISTINCT user_id) FILTER (kind = 'deposit') AS total_distinct_deposit_users,
        coalesce(sum(amount) FILTER (kind = 'withdrawal'), 0) AS total_withdrawal_amount,
        coalesce(sum(amount) FILTER (kind = 'deposit'), 0) AS total_deposit_amount
    FROM levelled JOIN (
        SELECT event_date, level, jurisdiction, count(DISTINCT user_id) AS total_active_users
        FROM levelled GROUP BY ALL) USING (event_date, level, jurisdiction)
    GROUP BY ALL
)
"""

COVERED_PERIOD = "event_date BETWEEN DATE '2020-01-01' AND DATE '2023-08-23'"


def build_extracts_query(query: str, predicate: str = "true") -> str:
    """Wrap `query` with the model CTEs, built from the extract rows matching `predicate`."""
    return f"WITH {_EXTRACT_CTES}, {_MODEL_CTES.format(loaded=predicate)} SELECT * FROM ({query})"


def build_lines_query(query: str, predicate: str = "true") -> str:
    """Wrap `query` with the model CTEs, built from the export lines matching `predicate`."""
    return f"WITH {_LINE_CTES}, {_MODEL_CTES.format(loaded=predicate)} SELECT * FROM ({query})"


def cast_to_double(decimal_expr: str) -> str:
    """Cast a decimal to the nearest double via VARCHAR; DuckDB's direct cast can be one ULP off."""
    return f"({decimal_expr})::VARCHAR::DOUBLE"
