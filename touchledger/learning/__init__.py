"""Models that learn from the data instead of applying fixed rules.

All work that scales with data volume runs in Spark. The driver only processes fixed-size
summaries, such as 128 channel sets or a 3x3 covariance matrix.
"""
