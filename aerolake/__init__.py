"""aerolake: airline-operations analytics on Spark.

Flight records arrive as CSV drops, nested JSON feeds, landed API pages and
a live stream.  The library cleans them into one typed fact table
(``raw_flights``), stages it (``stg_flights``) and derives three marts:
daily carrier punctuality (``fct_delays``), directed route performance
(``mart_route_performance``) and hour-by-weekday congestion
(``mart_congestion``).  Report functions shape the marts for APIs,
dashboards and BI exports.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark built-ins, so the same definitions run in batch and in Structured
Streaming.
"""

__version__ = "0.1.0"
