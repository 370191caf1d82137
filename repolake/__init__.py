"""repolake: a Spark-native lake for code-repository listings.

The package turns paged REST listings of many organizations into a raw
snapshot, a typed and enriched history partitioned by processing date, an
analytics dataset and a relational table, and it answers the operational and
analytical questions a data team asks of that lake. Everything runs as Spark
DataFrame jobs; the caller owns the SparkSession and passes in paths.
"""

__all__ = ["schemas"]
