"""slaterank: session-based hotel ranking on Spark.

From a click log of hotel searches and an item catalogue, slaterank marks the
clickouts to predict, expands each displayed result list ("slate") into one
candidate row per item, computes session, item, price, position and co-click
features, fits a distributed learning-to-rank model, evaluates it with MRR and
nDCG, and exports ranked recommendation lists.

Every operator is a function from DataFrames to a DataFrame, built on Spark
SQL built-ins and MLlib, so Catalyst plans the work and it scales with the
cluster.
"""

__version__ = "0.1.0"
