"""migrakit: incremental schema migration and data consolidation on Spark DataFrames.

The library moves an inventory shop from a legacy database layout to a refactored one.
Every step has the same shape: read source and target, keep the source rows whose natural
key the target still lacks, translate foreign keys through natural keys, clean, default
and stamp the columns, append, and read the target again to learn generated ids.

Sub-packages:

* ``functions`` -- column expressions (trimming, slugs, lineage codes, literals, decimals).
* ``operators`` -- DataFrame operators that know nothing about inventory: anti-joins,
  key remapping, skew-safe lookups, grouped first/sum, surrogate ids.
* ``sources``   -- table layouts, scans with schema checks, CSV import and export, the
  file-backed target store, insert scripts and JDBC.
* ``plans``     -- the migration jobs themselves and the reports that audit them.
* ``streaming`` -- the same jobs fed by Structured Streaming.
"""

__version__ = "0.1.0"
