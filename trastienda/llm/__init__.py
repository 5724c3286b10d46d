"""Operators that turn a web corpus into training data for language models.

Nothing else in the library depends on this package. Its functions are pickled by value and shipped
with their tasks, so executors need NumPy, PyArrow and the tokenizer but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
