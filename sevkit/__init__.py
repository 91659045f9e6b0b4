"""sevkit: supervised learning on vital-sign tables, written as Spark jobs.

The package reads raw and typed observation tables, makes reproducible
samples, fits decision trees, forests and small dense networks as distributed
jobs, scores rows, and returns metrics and explanations as DataFrames.

Sub-packages:

* ``sources``   - raw line ingestion, typed table readers, file sinks.
* ``functions`` - column-level helpers: the seeded row hash, number parsing,
  class cut expressions.
* ``operators`` - sampling, profiling, metrics, split search, tree growth,
  forests, networks, explanations, model selection.
* ``streaming`` - restartable Structured Streaming ingestion and scoring.
* ``plans``     - end-to-end jobs and the named queries over a data folder.
"""

FEATURES = ("qpa", "pulse", "resp")
TARGET = "severity"
LABEL = "label"
ID = "id"
