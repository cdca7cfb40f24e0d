"""Road-weather and traffic-accident analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from rimeway.period import ALL_TIME, YEAR_2017, Period

__all__ = ["ALL_TIME", "YEAR_2017", "Period"]

# Pickle functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
