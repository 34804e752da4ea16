"""Relational and statistical operators: DataFrame in, DataFrame out."""
