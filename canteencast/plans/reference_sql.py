"""Reference SQL for the jobs, runnable in DuckDB over the delivered tables.

Each ``<name>.sql`` file beside the job modules states what one job returns as a
plain SELECT over the delivered tables and over other jobs' results, referenced
by name.  :func:`reference_sql` inlines those upstream results as CTEs so that
the statement runs on its own with the delivered tables registered as views.
The tests compare every job with its statement.
"""

from __future__ import annotations

from importlib import resources

#: Upstream results each statement reads, besides delivered tables.
DEPENDS = {
    "clean_flow_counts": [],
    "flow_load_audit": [],
    "clean_meal_sales": [],
    "clean_weather": [],
    "latest_head_counts": [],
    "extract_page_counts": [],
    "calendar_by_date": [],
    "occupancy_curves": ["clean_flow_counts"],
    "smoothed_flow": ["occupancy_curves"],
    "daily_totals": ["occupancy_curves"],
    "occupancy_gaps": ["clean_flow_counts"],
    "daily_snapshots": ["occupancy_curves", "clean_meal_sales"],
    "classify_days": ["daily_snapshots"],
    "workdays": ["classify_days"],
    "intraday_profile": ["occupancy_curves", "workdays"],
    "intraday_quantiles": ["occupancy_curves", "workdays"],
    "same_weekday_history": ["occupancy_curves"],
    "segment_means": ["daily_snapshots", "workdays", "calendar_by_date"],
    "noon_weather": ["clean_weather"],
    "rain_features": ["clean_weather"],
    "date_flags": ["daily_snapshots", "calendar_by_date"],
    "weekday_series": ["daily_snapshots"],
    "seasonal_ewma": ["weekday_series"],
    "base_average": ["seasonal_ewma"],
    "past_weeks_mean": ["weekday_series"],
    "lagged_deviation": ["weekday_series", "base_average"],
    "fill_closed_days": ["weekday_series", "base_average"],
    "calendar_lags": ["daily_snapshots"],
    "arrival_features": ["occupancy_curves", "daily_snapshots"],
    "rolling_features": ["fill_closed_days"],
    "ewma": ["fill_closed_days"],
    "difference_series": ["fill_closed_days"],
    "slice_series": ["weekday_series"],
    "serving_features": ["fill_closed_days", "calendar_by_date"],
    "extend_calendar": ["serving_features", "calendar_by_date"],
    "seasonal_naive_scores": ["fill_closed_days"],
    "log_forecast_scores": ["fill_closed_days"],
    "residual_report": ["fill_closed_days"],
    "attendance_noise_floor": ["daily_snapshots", "workdays"],
    "align_predictions": ["daily_snapshots"],
    "next_unobserved": ["extend_calendar"],
    "training_rows": ["daily_snapshots", "date_flags"],
    "training_set": ["training_rows"],
    "encode_features": ["training_rows"],
    "polynomial_features": ["encode_features", "training_rows"],
    "impute_median": ["daily_snapshots"],
    "fit_by_weekday": ["daily_snapshots"],
    "linear_backtest": ["daily_snapshots"],
    "acf": ["fill_closed_days"],
    "head_count_agreement": ["latest_head_counts", "daily_snapshots"],
    "append_observations": ["extend_calendar", "latest_head_counts", "base_average"],
    "upsert_forecasts": ["extend_calendar", "append_observations"],
    "assign_service_slot": [],
    "head_count_stream": ["latest_head_counts"],
    "flow_stream_occupancy": ["occupancy_curves"],
    "live_count_stream": ["extract_page_counts"],
}

#: Statements that only serve as inputs of others.
HELPERS = {"workdays", "weekday_series", "base_average", "training_rows"}


def statement(name: str) -> str:
    """The text of ``<name>.sql`` without comment lines."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, []):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """A self-contained statement for job ``name``."""
    chain = _order(name, [])
    upstream = chain[:-1]
    if not upstream:
        return statement(name)
    ctes = ",\n".join(f"{dep} AS (\n{statement(dep)}\n)" for dep in upstream)
    return f"WITH {ctes}\nSELECT * FROM (\n{statement(name)}\n)"


def available() -> list[str]:
    """Names of the jobs that have a reference statement (helpers excluded)."""
    return [n for n in DEPENDS if n not in HELPERS]
