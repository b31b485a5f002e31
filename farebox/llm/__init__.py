"""Training-data preparation on Spark: filtering, deduplication, tokens and search.

Every operator takes DataFrames and column names and returns a DataFrame;
``queries`` applies each of them to a folder of tables.
"""
