"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and any
other columns) or of web pages, and the job that applies it to a folder of tables.
Operators work on whole texts and treat a null text as an empty one.

Functions of this package that run on executors travel with the job, so the executors
need the libraries they use (NumPy, PyArrow and so on) but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
