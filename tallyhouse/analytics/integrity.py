"""Integrity checks that every completed load must pass. Run them after an import or a failure."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tallyhouse import tables
from tallyhouse.functions.measures import total
from tallyhouse.operators.cleaning import has_value
from tallyhouse.operators.frames import union_tables
from tallyhouse.operators.levels import HOLDER, get_current_levels
from tallyhouse.tables import Table

# Row-level constraints, checked in addition to required values.
ROW_RULES = {
    tables.USER_DAILY_SNAPSHOT: {
        "some_activity": "greatest(qty_deposits, qty_withdrawals, qty_logins) > 0",
        "active_means_transacted": "is_active = (qty_deposits > 0 OR qty_withdrawals > 0)",
    },
    tables.DAILY_STATS: {
        "users_within_segment": (
            "greatest(total_distinct_deposit_users, total_distinct_withdrawal_users)"
            " BETWEEN 1 AND total_active_users"
        ),
    },
}


def check_star_schema(curated: Mapping[Table, DataFrame]) -> DataFrame:
    """Validate the star schema, returning `rows_checked` and `violations` per table and `rule`."""
    results = {table: _check_rows(df, table) for table, df in curated.items()}
    dimension = tables.DIM_USER_JURISDICTION
    level_check = _check_current_levels(
        curated[dimension], curated[tables.FACT_USER_LEVEL]
    )
    return union_tables(
        {**results, dimension: results[dimension].unionByName(level_check)}
    )


def _check_rows(df: DataFrame, table: Table) -> DataFrame:
    """Check a table's key uniqueness and all of its row-level rules in one pass."""
    required = (
        has_value(name, data_type)
        for name, data_type in table.columns.items()
        if name not in table.optional
    )
    rules = {"required_values": " AND ".join(required), **ROW_RULES.get(table, {})}
    counts_by_key = df.groupBy(*table.key).agg(
        count("*").alias("rows_checked"),
        (count("*") - 1).alias("unique_key"),
        *(
            expr(f"count_if(({rule}) IS NOT TRUE) AS {name}")
            for name, rule in rules.items()
        ),
    )
    rule_names = ["unique_key", *rules]
    return (
        counts_by_key.agg(
            *(total(name).alias(name) for name in ("rows_checked", *rule_names))
        )
        .unpivot("rows_checked", rule_names, "rule", "violations")
        .select("rule", "rows_checked", "violations")
    )


def _check_current_levels(dimension: DataFrame, history: DataFrame) -> DataFrame:
    expected = get_current_levels(history).withColumnRenamed(
        "current_level", "expected"
    )
    return (
        dimension.distinct()
        .join(expected, list(HOLDER), "full")
        .selectExpr(
            "'matches_level_history' AS rule",
            "count(*) AS rows_checked",
            "count_if(current_level IS DISTINCT FROM expected) AS violations",
        )
    )
