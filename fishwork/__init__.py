"""Fisheries work-plan tables on Spark.

From RFMO catch statistics, logbook landings, port length samples and at-sea
observer records, ``fishwork`` builds the tables of a national work plan for
fisheries data collection (stocks, biological variables, sampling frame) and
checks a filled-in work plan for consistency.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

from fishwork.config import DEFAULT_PLAN, WorkPlan

__all__ = ["DEFAULT_PLAN", "WorkPlan"]
