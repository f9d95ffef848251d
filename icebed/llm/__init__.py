"""Operators for preparing language-model training text at cluster scale.

Each module holds one operator: a general function on DataFrames and a thin
``job(spark, folder)`` that applies it to the stored tables.
"""
