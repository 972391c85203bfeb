"""Training corpus preparation: text extraction, filtering, deduplication, mixing and packing.

Operators take a DataFrame and the names of their input columns. Reporting operators return a fixed
schema and ignore other columns. Operators that filter or repeat rows preserve the input columns,
regardless of their names. Null text is treated as an empty string, and empty input produces empty
output. No other part of the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
