"""revlens: product-review analytics on Spark.

The library cleans and merges two review feeds (a Parquet feed and a
JSON-lines feed with its JSON-lines product catalog) into one canonical
review table, summarises it per customer and per product-day, ranks reviews
for dashboard searches, resolves drill-down picks to customer and product
profiles, and maintains landing and moderation views as streams.

Every function maps DataFrames to DataFrames; I/O sits at the edges in
``revlens.sources`` and the composed jobs live in ``revlens.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
