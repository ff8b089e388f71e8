"""ctrforge: click-through-rate training data on Spark.

The library turns an advertising view/click log into labelled training data:

* ``operators.labeling`` attributes clicks to views and labels each view,
* ``operators.dimensions`` builds product, advertiser and media dimensions,
* ``operators.features`` enriches labelled rows and encodes feature vectors,
* ``operators.sampling`` draws repeatable, partition-independent samples,
* ``plans`` wires those operators into jobs that write partitioned Parquet,
* ``streaming`` runs the hourly counters and the labeller on a stream.

Every function takes and returns DataFrames; only the ``plans`` write.
"""

__version__ = "0.1.0"
