"""Object-storage usage and cost analytics on Apache Spark.

The package is layered, and each layer depends only on the ones listed before it:

* ``functions``: ``Column -> Column`` expressions.
* ``sources``: readers, tables and the shared scratch directory.
* ``operators``: ``DataFrame -> DataFrame`` transformations.
* ``models``: forecasting, clustering and other fitted models.
* ``jobs``: batch jobs that write tables.
* ``streaming``: restartable streaming jobs that keep tables up to date.
* ``plans``: ready-to-run queries over a directory of input tables.

The optional ``llm`` package prepares training data. It depends on these layers, and none of them depend on it.
"""

__version__ = "0.1.0"
