"""Spark models trained on the feeds: segments, regions, repeat purchases, demand, recommendations.

Each takes a cutoff time that limits its input, so it can be backtested against later data.
"""
