"""seqledger: consolidate and report viral sequencing results with Spark.

The library reads the outputs of a sequencing run tree (alignment metrics, lineage
and clade calls, per-sample variant tables) together with the lab's sample sheets,
reconciles sample identifiers, stores everything as entity-attribute-value (EAV)
Parquet tables partitioned by load, and pivots the store back into one-row-per-sample
reports. Every step is a DataFrame transformation, so one job handles any number of
runs.

Layout:

* ``seqledger.functions`` -- column expressions (sample-ID rules, path parsing, load IDs).
* ``seqledger.sources``   -- raw tables, file manifests and scans of the run tree.
* ``seqledger.operators`` -- reusable DataFrame operators (numbering, melt/pivot,
  sample assembly, graph components, similarity).
* ``seqledger.plans``     -- jobs: store loads, reports, audits and analytics.
* ``seqledger.streaming`` -- incremental loads driven by the file listing.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
