"""shoptrail: shopping clickstream analytics on Spark.

Browser actions arrive as JSON payloads on named topics. The package parses
them into typed events, counts them in event-time windows under a watermark,
keeps per-topic totals as metrics, audits payloads, offsets and counter
samples, and delivers results to document, push and topic sinks. Every
operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves stored tables and Structured Streaming.
"""

__version__ = "0.1.0"
