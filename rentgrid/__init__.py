"""rentgrid: a layered (bronze, silver, gold) rental-listing and census analytics engine on Spark.

Every job is a plain function from DataFrames to a DataFrame, built only from Spark's
built-in operators so that Catalyst can prune, push down and plan the whole chain.
"""

__all__ = ["session"]
