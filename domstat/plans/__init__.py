"""Whole jobs: read the inputs from a folder, run the operators, write tables.

Every job takes the ``SparkSession`` and the folder holding the input
tables and returns a DataFrame with its result.
"""
