"""vitalis: patient readings to features, readmission models and scores on Spark.

Packages: `operators` (DataFrame logic), `sources` (tables and files),
`functions` (column expressions), `ml` (training and scoring),
`streaming` (incremental jobs) and `plans` (runnable jobs over a tables
directory).
"""

__version__ = "0.1.0"
