"""harborcast: port-risk analytics on Spark.

DataFrame-in, DataFrame-out operators that clean raw maritime sources, join
them into a port-by-year panel, derive connectivity-graph features, fit and
evaluate rare-event classifiers, score what-if shock scenarios and rank
mitigation spending.
"""

__all__ = ["session"]
