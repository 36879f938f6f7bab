"""busdrift: bus-arrival polling analytics on Spark.

Landed arrival polls are flattened into observations, deduplicated, pivoted into
one snapshot per poll and service, followed from poll to poll to measure how each
predicted arrival drifts, and summarised into daily waiting, delay, punctuality and
crowding figures.  Route timetables give each stop's service hours, which can gate
the polls.  Every step is a DataFrame -> DataFrame function so that Catalyst plans
the whole chain.
"""

__version__ = "0.1.0"
