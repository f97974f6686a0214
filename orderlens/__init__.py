"""orderlens: marketplace order, review and lead analytics on Spark.

The package turns raw marketplace exports (orders, payments, reviews, customers,
products, sellers, leads and deals) into an order-level star schema and answers
questions on top of it: where orders drop out of the purchase funnel, how delivery
time relates to ratings, how monthly cohorts come back, what review text says,
which complaint themes recur, and how customers segment by recency, frequency and
spend.

Layout:

- ``sources``: declared schemas, raw readers (Parquet and CSV), warehouse writers.
- ``functions``: column expressions shared by every operator (ingest rules,
  strict time parsing, rounding, day and month arithmetic, tokenising, labels).
- ``operators``: ``DataFrame -> DataFrame`` building blocks, one module per area.
- ``plans``: whole jobs that read, compute and write (warehouse load, funnel
  report, review report, segmentation report, resumable run of all stages, upsert).
- ``streaming``: Structured Streaming versions of the fact table and its reports.
- ``entrypoints``: one function per named result taking ``(spark, raw_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
