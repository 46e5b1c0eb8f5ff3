"""Operators that prepare text for training language models.

*Documents* are rows with an integer ``doc_id`` and a ``text``; *pages* have a ``page_id``, a
``url`` and ``html``. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
