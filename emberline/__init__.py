"""Security analytics on Spark.

emberline turns endpoint process-launch telemetry into detections, risk-scored
alerts, entity graphs and process-lineage investigations, and prepares,
classifies and clusters labelled network connection records. Every operator is
a plain function from DataFrames to DataFrames, so Catalyst plans the whole
chain and nothing is collected on the driver.

Subpackages:

* ``sources``   readers for the raw collector lines, connection files, catalog tables
* ``sinks``     appends, keyed upserts, CSV exports and event delivery
* ``functions`` column expressions shared by operators (evidence JSON, ids, references)
* ``operators`` detections, signals and alerts, hunting, lineage, health, features, models
* ``plans``     end-to-end jobs over a folder of tables, one per named query
* ``streaming`` incremental versions of the burst rule, signal upsert and ingest
"""

import sys

from pyspark import cloudpickle

# Python code that runs inside Spark tasks (pandas UDFs, grouped pandas
# functions, partition writers) is shipped with each task by value, so the
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]

__version__ = "0.1.0"
