"""riskloom: user risk analytics on Spark.

The library turns raw bank users, card transactions, hospital visits and landed
CSV exports into pseudonymised tables, one feature row per user, cohort
summaries, Bayesian risk-rate estimates and trained, scored classifiers.
Every step is a DataFrame-in, DataFrame-out function, so Catalyst plans the
whole job and nothing passes through the driver except small results.
"""

__version__ = "0.1.0"
