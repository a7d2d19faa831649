"""logweave: batch and streaming analytics over access logs, text and keyed records on Spark.

Every job is a plain ``DataFrame -> DataFrame`` composition of Spark built-ins, so Catalyst can
push filters into scans, prune columns and pick join strategies, and the same operator code runs
on a bounded table or an unbounded stream.

Subpackages
-----------
``sources``    readers: tables, captured message topics, Kafka, text/CSV files, replay source
``functions``  column expressions: strict number/time parsing, line splitting, JSON documents
``operators``  reusable transforms: log parsing, co-groups, per-group top-N, layout, user functions
``plans``      the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame
``streaming``  Structured Streaming jobs: event-time windows, processing-time word counts, sinks
``sinks``      delivery: text folders, JDBC, Kafka, search-index bulk files, keyed upsert tables
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "sinks"]


def _ship_by_value() -> None:
    """Serialize this package's Python functions by value when Spark sends them to executors.

    Python workers then need only PySpark, pandas and PyArrow, not an installed copy of this
    package; a cluster that installs the package works the same way.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
