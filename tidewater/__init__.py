"""tidewater: change data capture and incremental API ingestion on Spark.

The package turns captured database change logs (PostgreSQL logical
replication messages and MySQL binlog row events) and landed API pages into
replicated tables, change histories and flattened, upserted API tables.
Everything is expressed as DataFrame jobs so that Catalyst plans the work and
the cluster partitions it.

Sub-packages:

* ``sources``   - readers: captured logs, API pages, snapshots.
* ``functions`` - ``Column`` expressions: log positions, type conversions,
  glob filters, GTID sets, geometry.
* ``operators`` - DataFrame-to-DataFrame operators: transaction assignment,
  schema versions, change records, merges, flattening, cursors.
* ``sinks``     - append, replace, upsert and versioned table writers.
* ``plans``     - end-to-end jobs taking ``(spark, base_dir)``.
* ``streaming`` - restartable Structured Streaming replication.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value inside Python tasks.

    The Arrow-batched decoders run on executors; pickling them by value means
    executors need no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
