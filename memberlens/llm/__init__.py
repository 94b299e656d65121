"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions of DataFrames, and a
``<name>_job(spark, source_dir)`` that applies it to the Parquet tables of a
folder. Nothing else in the library imports this package.
"""
