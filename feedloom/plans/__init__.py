"""Jobs over the feed tables, one function per job.

Each job is ``job(spark, folder, ...)``: it reads the tables it needs from
``folder`` (``<folder>/<table>.parquet``) and returns a lazy DataFrame.  The
work itself lives in operators that take DataFrames, so the same code runs on
catalog tables, Kafka topics or streaming micro-batches.
"""
