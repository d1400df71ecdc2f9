"""Clickstream analytics on Spark.

Lands item views and reviews, finds IP addresses that view items suspiciously
fast, keeps a blocklist and removes that traffic, labels spam reviews and builds
the item, category, device and rating reports. Every job is a composition of
DataFrame and Structured Streaming operators; see ``clickguard.plans`` for the
runnable jobs and ``clickguard.operators`` for the building blocks.
"""

__all__ = ["functions", "operators", "plans", "schemas", "sinks", "sources", "streaming"]
