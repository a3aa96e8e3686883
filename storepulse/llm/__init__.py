"""LLM training data preparation: filtering, deduplication, source mixing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Some also
use ``source`` or ``lang``. Analysis operators ignore all other columns, while filtering and
resampling operators pass them through unchanged. The rest of the library does not depend on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
