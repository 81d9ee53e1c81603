"""Prepare a text corpus for language model training: scan, filter, deduplicate, redact, tokenize and shard it."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
