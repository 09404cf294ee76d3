"""Operators that prepare documents, web pages and benchmarks for language-model training.

Nothing outside this package imports it. Operators take and return DataFrames;
``queries`` binds each of them to the tables of one folder.
"""
