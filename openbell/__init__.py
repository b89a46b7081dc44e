"""openbell: a Spark-native engine for daily opening-price signals.

The package turns landed daily price bars into a validated opening-price
table, builds scaled forty-price feature windows, scores them with a
recurrent forecasting network (or an exact stand-in model), settles each
forecast against the price that later arrives, boosts forecasts by their
running bias, derives buy and sell signals on an exchange trading
calendar, and sizes orders against trade ledgers.  Every step is a
DataFrame transformation over all companies and all dates at once; the
streaming package runs the same rules incrementally.

Sub-packages:

* ``sources``   – declared schemas and readers for landed tables and logs.
* ``functions`` – column-level helpers (money rounding, calendar, scaling,
  the network's forward pass used inside Arrow batches).
* ``operators`` – DataFrame -> DataFrame building blocks.
* ``plans``     – composed jobs (ingest, backfills, daily runs, reports).
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
