"""DuckDB reference SQL for the cleaning queries."""

from tallyhouse.plans.model_sql import (
    COVERED_PERIOD,
    cast_to_double,
    build_extracts_query,
    build_lines_query,
)

_AS_REPORTED = f"* EXCLUDE (seq) REPLACE ({cast_to_double('amount')} AS amount)"

CLEAN_USER_ROSTER = build_extracts_query("SELECT user_id FROM roster")
CLEAN_EVENTS = build_extracts_query("SELECT * EXCLUDE (seq) FROM trusted_event")
CLEAN_DEPOSITS = build_extracts_query(f"SELECT {_AS_REPORTED} FROM trusted_deposit")
CLEAN_WITHDRAWALS = build_extracts_query(
    f"SELECT {_AS_REPORTED} FROM trusted_withdrawal"
)
CLEAN_USER_LEVELS = build_extracts_query("SELECT * FROM trusted_level")

CLEAN_ALL_TABLES = build_extracts_query(f"""
    SELECT table_name, event_date::VARCHAR AS day, count(*) AS raw_rows,
        count(is_trusted) AS trusted_rows
    FROM (SELECT table_name, seq, event_timestamp::DATE AS event_date FROM raw_rows)
    LEFT JOIN (SELECT table_name, seq, true AS is_trusted FROM trusted_rows) USING (table_name, seq)
    WHERE {COVERED_PERIOD}
    GROUP BY ALL
    UNION ALL
    SELECT 'user_id', 'all', (SELECT count(*) FROM raw_users), (SELECT count(*) FROM roster)
""")

PARSE_LANDING_TIMESTAMPS = build_lines_query("""
    SELECT seq, table_name, event_timestamp AS parsed, event_timestamp::DATE AS event_date,
        left(event_timestamp::VARCHAR, 19) AS normalized
    FROM typed_records WHERE table_name <> 'user_id'
""")

QUARANTINE_LANDING_LINES = build_lines_query("""
    SELECT l.seq, l.table_name, l.line,
        CASE
            WHEN r.seq IS NULL THEN 'malformed'
            WHEN l.table_name <> 'user_id' AND event_timestamp IS NULL THEN 'bad_timestamp'
            WHEN list_count(record_key) < len(record_key) THEN 'bad_key'
            WHEN r.seq < max(r.seq) OVER (PARTITION BY l.table_name, record_key) THEN 'superseded'
            ELSE 'bad_value'
        END AS reason,
        CASE
            WHEN reason <> 'bad_value' THEN NULL
            WHEN user_id IS NULL THEN 'user_id'
            WHEN l.table_name = 'event' THEN 'event_name'
            WHEN l.table_name = 'user_level' THEN 'level'
            WHEN NOT amount_ok THEN 'amount'
            WHEN l.table_name = 'withdrawal' AND interface IS NULL THEN 'interface'
            WHEN currency IS NULL THEN 'currency'
            ELSE 'tx_status'
        END AS bad_field
    FROM landing_lines l LEFT JOIN (
        SELECT *,
            CASE table_name
                WHEN 'user_id' THEN [user_id]
                WHEN 'user_level' THEN [user_id, jurisdiction, event_timestamp::VARCHAR]
                ELSE [id::VARCHAR, event_timestamp::DATE::VARCHAR]
            END AS record_key
        FROM typed_records) r ON r.seq = l.seq
    QUALIFY l.seq NOT IN (SELECT seq FROM trusted_rows UNION ALL SELECT seq FROM roster)
""")

QUARANTINE_RAW_ROWS = build_extracts_query("""
    SELECT table_name, seq,
        CASE
            WHEN event_timestamp IS NULL THEN 'no_timestamp'
            WHEN has_key IS NOT TRUE THEN 'empty_key'
            WHEN seq < last_seq THEN 'superseded'
            ELSE 'missing_value'
        END AS reason,
        CASE WHEN reason = 'superseded' THEN last_seq END AS superseded_by
    FROM (
        SELECT *, id IS NOT NULL AS has_key,
            max(seq) OVER (PARTITION BY table_name, id, event_timestamp::DATE) AS last_seq
        FROM raw_rows WHERE table_name <> 'user_level'
        UNION ALL
        SELECT *, user_id <> '' AND jurisdiction <> '',
            max(seq) OVER (PARTITION BY user_id, jurisdiction, event_timestamp)
        FROM raw_rows WHERE table_name = 'user_level')
    ANTI JOIN trusted_rows USING (table_name, seq)
""")
