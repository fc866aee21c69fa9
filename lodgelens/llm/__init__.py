"""Preparing text corpora for the training of language models.

Nothing else in the library depends on this subpackage. Its operators read only the columns they
document, so extra columns may have any name. A ``doc_id`` identifies one text: rows with the same
``doc_id`` are treated as duplicates.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage's batch functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
