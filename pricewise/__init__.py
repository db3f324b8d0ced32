"""pricewise: daily price validation, similar-stock recommendation and per-ticker forecasting on Spark.

Jobs live in ``pricewise.plans`` (functions of a session and a tables folder),
building blocks in ``pricewise.operators``, readers in ``pricewise.sources``
and streaming jobs in ``pricewise.streaming``.  ``python -m pricewise`` runs
any job from the command line.
"""

__version__ = "0.1.0"
