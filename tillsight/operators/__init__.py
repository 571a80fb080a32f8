"""DataFrame operators: pricing joins, RFM aggregation, feature cleaning,
k-means, cluster scores and segment naming."""
