"""Preparing text collections for language-model training.

Each module holds one operator with a general DataFrame interface and, below it, the report
job over a folder of tables.  ``corpus_pipeline.py`` chains five of them.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors by value: no copy has to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
