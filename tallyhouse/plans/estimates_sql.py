"""DuckDB reference SQL for the approximate queries that have an exact expected result."""

APPROX_HEAVY_USERS = """
    SELECT user_id, count(*) AS approx_rows FROM raw_events WHERE user_id <> ''
    GROUP BY user_id
    HAVING count(*) * 500 >= (SELECT count(*) FROM raw_events WHERE user_id <> '')
"""
