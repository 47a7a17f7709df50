"""Entry points: each reads a folder of tables and returns one report.

Every function takes ``(spark, tables)`` where ``tables`` is a folder holding
``<table>.parquet`` datasets, plus optional parameters with documented
defaults, and returns a lazy DataFrame.
"""
