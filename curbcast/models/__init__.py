"""Forecasting models: rule-based baselines, per-zone ARIMA, and per-zone or global boosted trees."""

from pyspark import cloudpickle

from curbcast.models import arma, forest

# These two modules run on executors. Pickle them by value so that executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(arma)
cloudpickle.register_pickle_by_value(forest)
