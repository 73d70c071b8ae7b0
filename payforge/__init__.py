"""payforge: a Spark-native payroll warehouse.

Raw payroll and master files (already landed as string tables) are profiled and
cleaned under a per-file data-quality policy, staged, and loaded into a star
schema (employee, agency, title and date dimensions plus a pay-record fact)
with two marts and an overtime report on top.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
