"""feedloom: turn semi-structured feeds into tables and analyse them with Spark.

The library reads message topics, recorded API responses, scraped web pages,
database tables and text, JSON or CSV files; parses, validates and flattens
nested records; lands them in catalog tables in batch or through restartable
Structured Streaming queries; and computes word counts, category shares,
per-group ranges, keyed snapshots and searches.  Every operator is a plain
function from DataFrames to DataFrames, so the same code serves batch jobs
and streaming micro-batches.
"""

__version__ = "0.1.0"
