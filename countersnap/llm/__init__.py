"""Training-corpus operators: filtering, deduplication, privacy, scoring, mixing and formatting.

Every operator takes DataFrames and returns a DataFrame. The thin functions of
``(spark, folder)`` at the end of each module apply one to the tables of a dataset folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run on executors travel with the job by value, so the
# package need not be installed there. What they receive by broadcast is plain data.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
