"""Operators that prepare a text corpus for language model training. See ``README.md`` in this package for a list.

- The top-level modules are the Spark operators; ``queries`` applies them to a warehouse directory.
- ``support``: Spark helpers shared by several operators.
- ``kernels``: NumPy routines that a task runs on a single text block or shard.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
