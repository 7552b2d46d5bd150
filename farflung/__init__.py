"""Class counts, diameters, covering centers and diverse subsets on Apache Spark.

Operators work on two kinds of DataFrame:

* *records* have a ``record_id`` and a ``label``;
* *points* have a unique 64-bit ``id`` and a fixed-length ``vec`` of finite doubles. The id
  represents the input position and breaks all ties, so exact results do not depend on row order or
  partitioning. Use ``farflung.operators.validation.as_points`` to build such a DataFrame.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
