"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with a 64-bit ``doc_id`` and a ``text`` column. Unless
documented otherwise, other columns are ignored regardless of their names. Null text is treated as
an empty string, and an empty input produces an empty result.
"""

from pyspark import cloudpickle

import tierlake

# Pickle the batch functions by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(tierlake)
