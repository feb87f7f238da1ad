"""Point-in-time customer analytics on Spark.

The library turns versioned (valid-from / valid-to) warehouse tables, dated
event feeds and a monthly customer spine into per-customer features as of a
chosen date.  Generic building blocks live in ``functions`` (column
expressions) and ``operators`` (DataFrame-to-DataFrame steps); the insurance
feature job that uses them lives in ``plans.insurance``; ``sources`` binds
and stores tables and ``streaming`` ingests the feeds incrementally.
"""

from vantage.config import RunDates

__all__ = ["RunDates"]
