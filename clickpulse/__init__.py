"""clickpulse: click-stream analytics on Spark.

Ingests raw click messages from a topic (or its landed Parquet copy), validates
and decodes the JSON payloads, counts clicks per page in event-time or
arrival-time windows with watermarks, archives valid clicks, enriches them from
lookup tables, and keeps running word counts over text feeds.  Every function
is a plain ``DataFrame -> DataFrame`` transform or a Structured Streaming job
builder, so Catalyst plans, shuffles and stores state.
"""

__version__ = "0.1.0"
