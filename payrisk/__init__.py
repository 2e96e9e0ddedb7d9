"""payrisk: card-payment risk analytics on Spark.

DataFrame operators for ingesting payment messages, building time, velocity,
location and spending features, screening transactions with rules, scoring
them with boosted-tree ensembles, explaining the scores, monitoring drift and
feeding verdicts back into training.  Batch tables and Structured Streaming
share the same column expressions.
"""

__all__ = ["config"]
