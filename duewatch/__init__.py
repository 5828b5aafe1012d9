"""Duewatch uses Apache Spark to predict which sales are most likely to be paid late."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side functions by value, so executors don't need the package installed and
# always run the same code as the application that submitted the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
