"""stockplan: retail demand forecasting and stock planning on Spark.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column`` builder
that composes with ``DataFrame.transform``. Sales history is cleaned, turned
into a gap-free daily series per product, modelled per product (least squares
and a random forest, chosen by a chronological holdout), forecast, and turned
into monthly and weekly stock plans that are compared with actual demand.
"""

__version__ = "0.1.0"
