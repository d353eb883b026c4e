"""glasswing: dataset and model diagnostics as Spark DataFrame jobs.

Operators take DataFrames and return DataFrames; the jobs in
``glasswing.plans`` read the input tables from a folder and wire the
operators together.  Everything runs on Spark over whole tables.
"""

__version__ = "0.1.0"
