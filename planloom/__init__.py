"""A layered data warehouse for university study plans, built on Spark DataFrames."""
