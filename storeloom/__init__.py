"""storeloom: an online-store analytics warehouse built from Spark DataFrame expressions.

Raw store exports (orders, products, customers) are landed as text, typed into
staging tables, shaped into a star schema (product, historical product and
customer dimensions; line and order facts), rolled up into product-family sales
reporting and audited with grain, coverage and reconciliation checks.

Every transformation is a function from DataFrames to a DataFrame, so Catalyst
sees the whole plan and the same code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
