"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``jobs`` binds them to a folder of tables.
"""
