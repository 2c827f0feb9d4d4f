"""Cross-marketplace price analytics on Spark.

The package turns landed marketplace data into DataFrames: dated catalogue
workbooks from a resale marketplace, a retailer's lookup log, saved search
pages and API responses, and a price-monitor observation stream.  Every
operator is a function from DataFrames to a DataFrame, so Catalyst plans the
whole job; only ``sources`` and ``plans`` touch storage.
"""

import sys

from pyspark import cloudpickle

# Executors may not have this package installed; a few operators run Python
# inside tasks (Misra-Gries summaries, HTML card parsing, the monitor's state
# machine).  Pickling the package's functions by value ships them with the
# task instead of requiring an import on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]

__version__ = "0.1.0"
