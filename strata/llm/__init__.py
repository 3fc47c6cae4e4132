"""Preparing text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions, and a
thin report of the form ``(spark, root) -> DataFrame`` that applies it to a
whole table under ``root``.
"""
