"""Exploratory data profiling: chart-ready tables on ratings, users and locations."""
