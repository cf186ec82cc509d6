"""Text corpus preparation for LLM training: filtering, deduplication, token counting, mixing and archives.

Nothing else in the library depends on this package. Its executor-side functions are pickled by value with each
job, so workers need NumPy, PyArrow and the text libraries, but do not need Viewmere installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
