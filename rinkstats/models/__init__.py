"""Ratings, network analysis and machine learning models built on the tables."""
