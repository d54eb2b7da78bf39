"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``; vectors are rows with a ``vec_id`` and
an ``embedding``. Reports define their own schema and filters preserve their input columns, so extra
input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
