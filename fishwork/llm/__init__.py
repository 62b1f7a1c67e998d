"""Preparing text corpora for language-model training.

Near-duplicate removal, content filters, personal-data removal, source mixing
and tokenization, each a function from DataFrame to DataFrame.  Work that
Spark's own functions cannot express runs in the executors' Python workers on
Arrow batches; this package ships its own code with those tasks, so the
executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
