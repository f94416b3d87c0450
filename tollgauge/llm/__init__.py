"""Prepare a text corpus for training a language model.

The operators take a DataFrame with the columns `doc_id` and `text`, and return all input rows with their output
columns added. An output column replaces an input column of the same name. All other columns pass through
unchanged, regardless of name. An empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
