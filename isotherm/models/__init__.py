"""Forecasting models.

Baselines and the ARMA and additive models are fitted per series. Linear and tree models are pooled:
one distributed fit over the rows of all series.
"""
