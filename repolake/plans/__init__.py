"""Jobs and queries of the lake. Each takes the SparkSession and a data folder."""
