"""Runnable plans: each reads stored tables from a folder and returns the result DataFrame.

Every plan function takes ``(spark, root)``, where ``root`` holds the tables
as ``<name>.parquet``. Constants ending in ``_SQL`` state the same result in
plain SQL over those tables (registered as views under their names); the test
suite compares the two.
"""
