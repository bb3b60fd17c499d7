"""firmlake: a Spark-native lake and warehouse for data that publishers overwrite in place.

Tax releases, business-register snapshots and annual reports are kept as
versioned snapshots with row-level lineage.  The library rebuilds history from
those versions (latest values, revisions, Type 2 dimensions), attaches
attributes with as-of joins, resolves conflicting figures, and computes
company, sector and region analytics, with data contracts gating publication.

Layers:

* ``firmlake.functions`` -- Column expressions (parsing, region groups, ratios).
* ``firmlake.operators`` -- generic DataFrame-in, DataFrame-out operators with
  column names as parameters (top-1 per key, skew-safe lag and rank, as-of
  joins, SCD2, unpivot, conflict resolution, data contracts).
* ``firmlake.sources`` -- intake of landed downloads, CSV/ZIP conversion,
  manifests and publishing.
* ``firmlake.plans`` -- the company warehouse composed from the operators.
* ``firmlake.streaming`` -- incremental versions of the main derivations.
* ``firmlake.jobs`` -- one function ``(spark, root) -> DataFrame`` per job.
"""

__version__ = "0.1.0"
