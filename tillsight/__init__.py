"""Customer analytics on Spark: RFM features from point-of-sale lines, k-means
customer segments, cluster quality scores, and warehouse, file and JDBC sinks.

Every job is a lazy DataFrame plan; only bounded results (cluster centres, a
handful of per-cluster rows) ever reach the Spark driver.
"""

FEATURES = ("recency_days", "frequency", "monetary_value")

__all__ = ["FEATURES"]
