"""Text preprocessing for language model training: scans, quality filters, deduplication, mixing and tokenization.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Words are
delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
