"""One function per query, each taking a SparkSession and the folder holding the tables."""
