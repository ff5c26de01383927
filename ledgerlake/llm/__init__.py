"""Text corpus preparation for LLM training: filtering, deduplication, scoring, archiving and mixing.

Nothing else in the library imports this package. See ``README.md`` in this directory for its operators.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
