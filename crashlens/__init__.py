"""crashlens: traffic-collision analytics on Spark.

Cleans raw crash, unit and person records, joins them into a person-level
fact table and computes the dashboard's reports, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
