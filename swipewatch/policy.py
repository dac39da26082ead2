"""Monitoring policy: thresholds and time intervals shared by all jobs."""

from datetime import timedelta

# An amount strictly above this is high spend; one at or below it goes to the warehouse.
HIGH_SPEND_THRESHOLD = 5000.0

# Transactions by one user in two countries within this interval indicate impossible travel.
TRAVEL_WINDOW = timedelta(minutes=10)

# Watermark delay: a stream drops rows at least this far behind the maximum event time seen.
ALLOWED_LATENESS = timedelta(minutes=15)

# Maximum producer clock skew allowed before rows count as future-dated.
CLOCK_TOLERANCE = timedelta(minutes=2)

# How often the deployed stream reads a micro-batch from the topic.
TRIGGER_INTERVAL = timedelta(seconds=10)

# Window size for aggregating ingress and reconciling it with the warehouse.
INGRESS_WINDOW = timedelta(hours=6)

# Lookback period of the category report, relative to its run time.
CATEGORY_LOOKBACK = timedelta(hours=24)
