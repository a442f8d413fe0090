"""viewcraft: viewing-behaviour analytics on Apache Spark.

Turns raw watch sessions, landed CSV rows, broker events and service logs into
session facts, user and show dimensions, marts, reports, data-quality scores
and audit analytics.  Every job is a lazy Spark DataFrame plan; only the
functions in ``viewcraft.sources`` and the writers in the plans touch storage.
"""

__version__ = "0.1.0"
