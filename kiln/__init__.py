"""kiln: supervised-learning data work on Spark.

Tables and labelled image collections go through the same stages as DataFrame
and MLlib jobs: ingest, profile, clean, split, label, augment, train, tune,
score and evaluate.  Every stage takes and returns DataFrames so that Catalyst
plans the work and only bounded results (model weights, metrics) reach the
Spark driver.

Subpackages:

* ``sources``   -- reading tables, archives, images and stored models.
* ``functions`` -- column expressions and small per-row helpers (keys, text,
  PNG decoding, pixel geometry).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- end-to-end jobs over a folder of input tables.
* ``streaming`` -- continuous ingestion of landing events.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
