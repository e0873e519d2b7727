"""DuckDB reference SQL for the twelve standard questions."""

from tallyhouse.plans.model_sql import build_extracts_query

_ACTIVE_USERS = (
    "count(*) AS total_active_users, count(*) FILTER (is_active) AS transacting_users"
)
_CURRENCIES_FROM_STATS = """
    SELECT count(DISTINCT currency) AS qty_currency
    FROM daily_stats WHERE date = DATE '2023-01-01' AND total_{kind}_amount > 0
"""
_CURRENCIES_FROM_FACT = """
    SELECT count(DISTINCT currency) FILTER (event_timestamp = event_date) AS qty_currency,
        count(DISTINCT currency) AS qty_currency_whole_day
    FROM {kind} WHERE event_date = DATE '2023-01-01'
"""

ACTIVE_USERS_ON_DAY = build_extracts_query(
    f"SELECT {_ACTIVE_USERS} FROM user_daily_snapshot WHERE date = DATE '2023-01-01'"
)
ACTIVE_USERS_BY_DAY = build_extracts_query(
    f"SELECT date, {_ACTIVE_USERS} FROM user_daily_snapshot GROUP BY date ORDER BY date"
)
USERS_WITHOUT_DEPOSIT = build_extracts_query(
    "SELECT * FROM dim_user ANTI JOIN deposit USING (user_id)"
)
CURRENT_USER_LEVELS = build_extracts_query("SELECT * FROM dim_user_jurisdiction")
FREQUENT_DEPOSITORS_TO_DATE = build_extracts_query("""
    SELECT user_id, count(*) FILTER (event_timestamp <= TIMESTAMP '2023-01-01') AS qty_deposits
    FROM deposit GROUP BY user_id HAVING qty_deposits > 5
""")
FREQUENT_DEPOSITORS_SINGLE_DAY = build_extracts_query("""
    SELECT user_id, event_date AS date FROM trusted_deposit SEMI JOIN roster USING (user_id)
    GROUP BY user_id, event_date HAVING count(*) >= 5
""")
USER_LAST_LOGIN = build_extracts_query("SELECT * FROM dim_user")
LOGINS_BETWEEN_DATES = build_extracts_query(
    "SELECT user_id, sum(qty_logins)::BIGINT AS qty_logins FROM user_daily_snapshot GROUP BY ALL",
    "event_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'",
)
DEPOSIT_CURRENCIES_FROM_STATS = build_extracts_query(
    _CURRENCIES_FROM_STATS.format(kind="deposit")
)
DEPOSIT_CURRENCIES_FROM_FACT = build_extracts_query(
    _CURRENCIES_FROM_FACT.format(kind="deposit")
)
WITHDRAWAL_CURRENCIES_FROM_STATS = build_extracts_query(
    _CURRENCIES_FROM_STATS.format(kind="withdrawal")
)
WITHDRAWAL_CURRENCIES_FROM_FACT = build_extracts_query(
    _CURRENCIES_FROM_FACT.format(kind="withdrawal")
)

_SUMMARIES = (
    ("active_users_on_day", ACTIVE_USERS_ON_DAY, "sum(total_active_users)"),
    ("active_users_by_day", ACTIVE_USERS_BY_DAY, "sum(total_active_users)"),
    ("users_without_deposit", USERS_WITHOUT_DEPOSIT, "count(last_login)"),
    ("current_user_levels", CURRENT_USER_LEVELS, "sum(current_level)"),
    ("frequent_depositors_to_date", FREQUENT_DEPOSITORS_TO_DATE, "sum(qty_deposits)"),
    (
        "frequent_depositors_single_day",
        FREQUENT_DEPOSITORS_SINGLE_DAY,
        "count(DISTINCT user_id)",
    ),
    ("user_last_login", USER_LAST_LOGIN, "count(last_login)"),
    ("logins_between_dates", LOGINS_BETWEEN_DATES, "sum(qty_logins)"),
    (
        "deposit_currencies_from_stats",
        DEPOSIT_CURRENCIES_FROM_STATS,
        "sum(qty_currency)",
    ),
    ("deposit_currencies_from_fact", DEPOSIT_CURRENCIES_FROM_FACT, "sum(qty_currency)"),
    (
        "withdrawal_currencies_from_stats",
        WITHDRAWAL_CURRENCIES_FROM_STATS,
        "sum(qty_currency)",
    ),
    (
        "withdrawal_currencies_from_fact",
        WITHDRAWAL_CURRENCIES_FROM_FACT,
        "sum(qty_currency)",
    ),
)

ANSWER_QUESTIONS_FROM_WAREHOUSE = " UNION ALL ".join(f"""
    SELECT '{question}' AS question, count(*) AS row_count, coalesce({total}, 0)::BIGINT AS total
    FROM ({query})
    """ for question, query, total in _SUMMARIES)
