"""tillroll: retail demand analytics on Spark.

Invoice lines are loaded from export files, cleaned into a staging layer,
aggregated into a daily product sales fact and a product dimension, checked
against data contracts, turned into forecasting features and used to fit a
baseline regression.  Every step is a DataFrame transformation, so Catalyst
plans the whole chain and the work is spread over the cluster.
"""

__version__ = "0.1.0"
