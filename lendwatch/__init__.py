"""lendwatch: credit-risk scoring and model monitoring on Apache Spark.

Sub-packages:

- ``sources``: table readers and the tolerant bureau CSV loader.
- ``functions``: column expressions (bands, tiers, decisions, draws).
- ``operators``: DataFrame-in, DataFrame-out building blocks (scoring,
  ranking metrics, drift, splits, training).
- ``plans``: the named reports and jobs, each a function of a session and a
  data folder.
- ``streaming``: Structured Streaming jobs for arrivals, staged files, late
  labels and incremental metrics.
"""

__version__ = "0.1.0"
