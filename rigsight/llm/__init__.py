"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. Unless documented otherwise, an operator returns one
row per input row, including duplicates, and passes extra columns through. A result column
overwrites any extra column with the same name.
"""

from pyspark import cloudpickle

import rigsight

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(rigsight)
