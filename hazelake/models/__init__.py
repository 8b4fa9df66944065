"""Statistical models of the readings.

Aggregation runs in Spark. Only results whose size is independent of the number of locations, such
as coefficients or cluster centroids, are collected to the driver.
"""
