"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Additional columns may have any name: each
operator either returns a separate result table or passes those columns through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
