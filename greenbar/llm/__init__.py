"""Operators that prepare text, embeddings and web pages as training data for language models.

Nothing else in the library depends on this package. Throughout it, a *word* is a sequence of
characters delimited by ASCII whitespace, and a document is a row with ``doc_id`` and ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
