"""Jobs: each function takes a SparkSession and the folder of landing tables and returns a DataFrame."""
