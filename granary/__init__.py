"""granary: Spark-native jobs for product clustering, kernel classification,
prediction messages and word counts.

Everything is a plain ``DataFrame -> DataFrame`` function or an MLlib
estimator; the caller owns the ``SparkSession``.  Sub-packages:

* ``sources``   -- readers for tables, delimited text, export lines, topics, JDBC
* ``sinks``     -- CSV folders, versioned tables, model storage
* ``functions`` -- column expressions (number parsing, UTF-8 repair, time text)
* ``operators`` -- profiling, imputation, scaling, splitting, k-means, word counts
* ``plans``     -- whole jobs and the named queries built from the operators
* ``streaming`` -- Structured Streaming consumers and scoring streams
"""

__version__ = "0.1.0"
