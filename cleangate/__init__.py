"""Table cleaning and data-quality gating on Spark.

The package normalizes raw string tables by declarative rules, profiles
them, decides whether a batch may be published and writes the batches that
pass.  Everything is expressed with DataFrame operations so Spark plans,
partitions and distributes the work.
"""

__version__ = "0.1.0"
