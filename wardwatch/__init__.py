"""wardwatch: patient vital-sign monitoring on Spark.

The library turns raw sensor messages into validated, enriched events, cuts each
patient's events into short batches, scores every event with a small dense
network, raises alerts for critical batches, and profiles and models a vitals
dataset.  Every step is a DataFrame -> DataFrame function (or a Column builder),
so the same code runs over batch tables and Structured Streaming sources.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers need no install."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
