"""Daily price bars on Spark: ingestion, indicators, trading signals, backtests and risk analysis."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's Python worker functions by value, so executors need only numpy, pandas
# and pyarrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
