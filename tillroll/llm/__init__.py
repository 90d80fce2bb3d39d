"""Prepare a text corpus for training language models: scoring, filtering, deduplication and encoding.

Operators take a DataFrame of documents with `doc_id` and `text` columns. Nothing else in the library
depends on this package.
"""

from pyspark import cloudpickle

import tillroll

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(tillroll)
