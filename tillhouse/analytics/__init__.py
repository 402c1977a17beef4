"""Analytical reports that supplement the marts, covering periods, products, orders, returns, customers and baskets.

Window partitions here hold one row per calendar day or month for each key, so key skew cannot make them large.
Ordering over unbounded groups uses :mod:`tillhouse.operators.ranking`.
"""
