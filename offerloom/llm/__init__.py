"""Preparation of text for language-model training: extraction, filtering,
deduplication, mixing and token files.

Every operator takes and returns DataFrames and works per partition or per
key, so none of them gathers the corpus in one place.  Nothing outside this
package imports it.
"""

import sys

from pyspark import cloudpickle

# functions reach the Python workers by value, so workers need no copy of this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
