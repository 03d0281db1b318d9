"""Text preprocessing operators for LLM training. The rest of ``reelward`` does not import them."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy helpers with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
