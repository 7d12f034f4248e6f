"""Clickstream analytics on Spark: page-view cleaning, visits, referrers, paths and streams."""
