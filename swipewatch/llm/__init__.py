"""Operators that prepare a text corpus for training language models.

They take a DataFrame with ``doc_id`` and ``text``. Null text is treated as empty, texts are
processed in full, and columns an operator does not reference have no effect on it. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
