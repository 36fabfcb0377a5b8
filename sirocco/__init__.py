"""sirocco: weather observation pipelines and analytics on Spark.

Raw API payloads, live snapshots, archive responses, text feeds and XML
reports are flattened, cleaned and loaded into Parquet tables; a star
schema, statistics, regression models and streaming jobs run on top.
Every operator is a function from DataFrames to DataFrames built from
Spark's DataFrame, SQL, MLlib and Structured Streaming APIs.
"""

__all__ = ["schemas"]
