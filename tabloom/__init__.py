"""tabloom: feature engineering, validation splits, neural training and batch scoring
for tabular data, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- table loaders with declared schemas, CSV/JSON readers and writers,
  file-digest checks.
* ``functions`` -- column expressions (seeded hashing, date parsing, composite keys).
* ``operators`` -- DataFrame operators: deduplication, ranking, splits, scaling,
  encoding, metrics.
* ``models``    -- a NumPy multilayer perceptron and a data-parallel trainer that runs
  each epoch as a Spark job.
* ``plans``     -- the end-to-end jobs (signal quality, equipment prices, house prices,
  cache verification) as functions of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value into Spark tasks, so Python workers
    run them without having the package installed or on their path."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
