"""Operators that turn a web crawl into training data for a language model.

The modules cover filtering (``quality_rules``, ``quality_classifier``, ``url_filter``, ``license_scan``,
``decontamination``), text extraction (``main_text``), deduplication (``jaccard_join``, ``repeated_spans``) and
output layout (``sharding``, ``packing``). ``queries`` applies each operator to the corpus tables. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
