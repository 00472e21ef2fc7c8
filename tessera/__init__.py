"""tessera: DataFrame-in, DataFrame-out analytics jobs on Spark.

Seven workloads share one set of building blocks:

* prose word statistics (``plans.words``),
* web access-log ingestion and reports (``plans.weblog``),
* TF-IDF entity resolution between two product catalogues (``plans.matching``),
* film rating statistics and low-rank recommendations (``plans.films``),
* linear regression of song release years (``plans.songs``),
* click prediction from one-hot and hashed categorical features (``plans.clicks``),
* PCA over keyed pixel time series (``plans.pixels``).

``sources`` turn raw tables into typed DataFrames with a quarantine for bad
records, ``functions`` hold column expressions, ``operators`` hold the
reusable DataFrame transformations and ``streaming`` holds the incremental
versions of the ingest and counting jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
