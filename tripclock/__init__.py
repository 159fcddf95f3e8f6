"""Taxi trip-duration analytics on PySpark.

- ``functions``: column expressions for timestamps, weekdays and tail probabilities.
- ``sources``: raw CSV lines, typed tables, exports, scratch tables, and the store and catalog of job outputs.
- ``operators``: ``DataFrame`` transformations for cleaning, profiling, model fitting and comparison.
- ``plans``: batch jobs, each taking a ``SparkSession`` and an input directory.
- ``streaming``: jobs that update tables and models as new files arrive.
"""

__version__ = "0.1.0"
