"""tallyframe: per-entity statistics from stored web tables, on Spark.

The library turns raw statistic table rows (or the stored HTML pages they came
from) into one audited row per entity, ranks entities on every statistic,
links records across sources by fuzzy name match, segments entities with
k-means and PCA, and models their market value with a random forest.

Sub-packages:

- ``functions``: column expressions (text cleaning, number and money parsing,
  name similarity).
- ``sources``: readers and writers (Parquet tables, HTML pages, CSV).
- ``operators``: DataFrame-to-DataFrame building blocks (roll-ups, ranking,
  audits, fuzzy joins, features, clustering, regression).
- ``plans``: end-to-end jobs over a folder of stored tables; every job takes
  ``(spark, root)`` and returns a DataFrame.
- ``streaming``: the incremental minutes roll-up over arriving lines.
"""

__version__ = "0.1.0"
