"""canteencast: occupancy analytics and canteen demand forecasting on Apache Spark.

Door-sensor counts, meal sales, weather and calendars become occupancy curves,
daily snapshots and weekday feature tables; regression and seasonal time-series
models are fitted, tuned, backtested and refreshed per site.  Every job is a
DataFrame plan keyed by ``site_id`` (or weather station), which is the axis the
work scales on.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions of this package that run inside Spark tasks (pandas batch solvers) are
    # serialised by value, so executors need no installed copy of the package.
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
