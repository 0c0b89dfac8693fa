"""DataFrame → DataFrame operators of the forecasting flow.

Each operator is a plain function over DataFrames that composes with
``DataFrame.transform``; ordered operators take a :class:`SeriesSpec` so no
series key is hard-coded.
"""
