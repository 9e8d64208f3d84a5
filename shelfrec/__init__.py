"""shelfrec: a Spark-native recommendation engine for user–book shelf data.

Preparation, seeded splits, non-negative factor models, exact and
approximate top-k recommendation, rating and ranking metrics, cold-start
factors from genre votes, and streaming ingestion, all on Spark DataFrames.
"""
