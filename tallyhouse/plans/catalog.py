"""Registry of the built-in queries available through the `report` command."""

from tallyhouse.plans import audits, estimates, reports

# These read the trusted and curated layers, so they run on either a lake or extracts.
ANY_SOURCE_REPORTS = (
    reports.level_as_of_day,
    reports.level_validity_intervals,
    reports.level_transitions,
    reports.transactions_with_level,
    reports.segment_active_users,
    reports.segment_population_by_day,
    reports.monthly_stats_rollup,
    reports.currency_totals_by_day,
    reports.running_net_flow,
    reports.top_depositors,
    reports.withdrawal_status_by_interface,
    reports.last_login_before_withdrawal,
    reports.frequent_depositor_since,
    reports.rolling_active_users,
    reports.deposit_cohort_retention,
    reports.login_to_deposit_funnel,
    audits.unusual_daily_volumes,
    audits.ids_on_several_days,
    audits.users_missing_from_roster,
    audits.reconcile_layers,
    estimates.approx_active_users_by_period,
    estimates.approx_segment_users_by_month,
    estimates.approx_amount_quantiles,
    estimates.project_level_mix,
    estimates.cluster_user_activity,
    estimates.predict_user_lapse,
    estimates.score_unusual_withdrawals,
)

# These inspect typed rows before cleaning, or their arrival dates, so they require extracts.
EXTRACT_ONLY_REPORTS = (
    audits.profile_raw_columns,
    audits.late_arrival_profile,
    audits.late_row_drift,
    audits.conflicting_level_records,
    estimates.approx_heavy_users,
)

REPORTS = {
    query.__name__: query for query in (*ANY_SOURCE_REPORTS, *EXTRACT_ONLY_REPORTS)
}
