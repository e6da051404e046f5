"""Jobs from sensor deliveries to occupancy curves, snapshots and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteencast.functions.columns import month_of
from canteencast.operators import coverage, profiles, repair, snapshots
from canteencast.operators import occupancy as occ
from canteencast.plans import ingest
from canteencast.plans.stages import follow, inputs_key
from canteencast.sources import stored, tables


def _around(months: list[str]) -> list[str]:
    """The months and their neighbours: a local day can begin or end in the next UTC month."""
    numbers = {12 * int(m[:4]) + int(m[5:]) - 1 + shift for m in months for shift in (-1, 0, 1)}
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in sorted(numbers)]


def occupancy_stage(spark: SparkSession, data_dir: str) -> str:
    """Folder of the occupancy curves by month of the local date."""
    source, sites = ingest.flow_stage(spark, data_dir), tables.load(spark, data_dir, "sites")

    def build(months: list[str] | None) -> DataFrame:
        if months is None:
            return occ.occupancy_curves(stored.read(spark, source), sites)
        days = _around(months)
        return occ.occupancy_curves(stored.read(spark, source, _around(days)), sites).where(month_of("date").isin(days))

    return follow(spark, f"{source}/occupancy-{inputs_key(spark, data_dir, ['sites'])}", [source], build, month_of("date"), by_day=True)


def occupancy_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running occupancy per site and local day, with local clock columns."""
    table = stored.read(spark, occupancy_stage(spark, data_dir))
    if table is None:
        return occ.occupancy_curves(ingest.clean_flow_counts(spark, data_dir), tables.load(spark, data_dir, "sites"))
    return table


def smoothed_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-interval box filter of entries and exits per site."""
    return occ.smoothed_flow(occupancy_curves(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and exits per site and local day."""
    return occ.daily_totals(occupancy_curves(spark, data_dir))


def snapshots_stage(spark: SparkSession, data_dir: str) -> str:
    """Folder of the daily snapshots by month."""
    curves, sold = occupancy_stage(spark, data_dir), ingest.sales_stage(spark, data_dir)

    def build(months: list[str] | None) -> DataFrame:
        parts = [stored.read(spark, root, months) for root in (curves, sold)]
        whole = occupancy_curves(spark, data_dir), ingest.clean_meal_sales(spark, data_dir)
        return snapshots.daily_snapshots(*[table.where("false") if part is None else part for part, table in zip(parts, whole)])

    return follow(spark, f"{curves}/snapshots-{sold.rsplit('=', 1)[1]}", [curves, sold], build, month_of("date"))


def daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy at 10:00, 11:30 and 12:20, meals sold and relative drops."""
    table = stored.read(spark, snapshots_stage(spark, data_dir))
    if table is None:
        return snapshots.daily_snapshots(occupancy_curves(spark, data_dir), ingest.clean_meal_sales(spark, data_dir))
    return table


def classify_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workday, closed or holiday per site day."""
    return snapshots.classify_days(daily_snapshots(spark, data_dir))


def intraday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of work-day occupancy per weekday and time."""
    return profiles.intraday_profile(snapshots.workday_curve_rows(occupancy_curves(spark, data_dir)))


def intraday_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-day occupancy percentiles per weekday and time."""
    return profiles.intraday_quantiles(snapshots.workday_curve_rows(occupancy_curves(spark, data_dir)))


def sample_day_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday curves of up to seven seeded random days per site and weekday."""
    return profiles.sample_day_curves(occupancy_curves(spark, data_dir))


def same_weekday_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the same weekday one to four weeks before each day."""
    return profiles.same_weekday_history(occupancy_curves(spark, data_dir))


def segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work-day means overall and by month third, weekday, month, week and event."""
    snaps = daily_snapshots(spark, data_dir).filter(snapshots.is_workday())
    return profiles.segment_means(snaps, ingest.calendar_by_date(spark, data_dir))


def occupancy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-days whose reporting grid has intervals that were never delivered."""
    return coverage.occupancy_gaps(ingest.clean_flow_counts(spark, data_dir),
                                   tables.load(spark, data_dir, "door_sensors"),
                                   tables.load(spark, data_dir, "sites"))


def repaired_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running occupancy every five minutes, with failed and impossible sensor counts replaced; stored by month."""
    source = ingest.flow_stage(spark, data_dir)

    def build(_: list[str] | None) -> DataFrame:  # what a sensor usually counts comes from all its rows
        return repair.repaired_occupancy(ingest.clean_flow_counts(spark, data_dir), tables.load(spark, data_dir, "door_sensors"),
                                         tables.load(spark, data_dir, "sites"))

    root = f"{source}/repaired-{inputs_key(spark, data_dir, ['sites', 'door_sensors'])}"
    table = stored.read(spark, follow(spark, root, [source], build, month_of("date")))
    return build(None) if table is None else table
