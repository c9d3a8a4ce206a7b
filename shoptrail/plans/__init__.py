"""Ready-to-run reports and jobs over a folder of stored tables.

Each function takes a Spark session and the folder holding the tables
(``topic_records``, ``topic_catalog``, ``action_catalog``,
``offset_commits``, ``metric_samples``) and returns a DataFrame.
"""
