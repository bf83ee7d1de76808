"""shelfcast: Spark-native data preparation for store-day retail demand forecasting.

The package turns raw retail feeds (daily sales lines, footfall reports, weekly stock
counts, promotion and store-event feeds) into a store-day training table, builds
calendar, lag, rolling, trend and encoding features on it, profiles and validates the
data, and cuts chronological training splits. Every step is a DataFrame-to-DataFrame
function, so steps compose with ``DataFrame.transform`` and run unchanged on a laptop
or a large cluster.

Layout:

* ``sources``   -- declared schemas, readers with partition pruning, landing writers.
* ``functions`` -- column expressions (calendar parts, holidays, demand multipliers).
* ``operators`` -- table-level building blocks (roll-ups, series windows, quality checks).
* ``plans``     -- end-to-end jobs that read a data folder and return a result.
* ``streaming`` -- Structured Streaming variants of the store-day roll-up and file checks.
"""

__version__ = "0.1.0"
