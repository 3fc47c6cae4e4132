"""End-to-end jobs over the market tables.

Each public job takes ``(spark, root)``, where ``root`` is the lake folder
holding one Parquet dataset per table, and returns a lazy DataFrame.  The
``*_SQL`` constants beside a job state the same result in plain SQL over
views named after the tables; the test-suite compares the two.
"""
