"""Basket and shopper analytics on Spark.

From tables of orders, order lines and products this package describes what
each basket contains, clusters baskets into order types, profiles each
shopper's habits, reduces the profiles to latent factors, and trains,
evaluates and applies classifiers that predict a shopper's next order type.
"""
