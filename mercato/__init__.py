"""Marketplace analytics on Spark.

Lands raw marketplace extracts, profiles and checks them, stages and enriches
orders, lines, payments, reviews, customers, sellers and products, and builds an
order fact with customer, product and seller dimensions.  Every operator is a
function from DataFrames to DataFrames made of Spark's built-in expressions.
"""

__version__ = "0.1.0"
