"""clickweave: clickstream enrichment, traffic counting and log indexing on Spark.

Every job is a function from DataFrames to a DataFrame, so the same logic runs
over a bounded table, a daily load or a Structured Streaming micro-batch.
"""

__version__ = "0.1.0"
