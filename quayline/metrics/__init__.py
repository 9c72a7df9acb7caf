"""Metrics layer: named business measures that can be queried by any dimension, filter and period.

``model`` declares the facts and dimensions, ``measures`` the aggregates over them, ``catalogue`` the formulas
derived from those measures, and ``variants`` the period, basis and variance options. ``evaluation`` computes metrics.
"""
