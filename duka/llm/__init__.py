"""Preparing text for language-model training: documents, web pages and conversations.

Each module holds one operation as a function from DataFrame to DataFrame, and beside it
a ``*_from_dir(spark, tables_dir)`` form that runs it over a stored table.
"""
