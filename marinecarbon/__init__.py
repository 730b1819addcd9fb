"""Attribution of fishing-vessel emissions to reported seafood catch, on Spark.

Subpackages:
  sources    declared-schema readers and table sinks
  functions  column expressions (projection, NULL-aware sums, joins)
  operators  DataFrame-in, DataFrame-out steps of the attribution and its reports
  plans      whole jobs over a data folder, the staged restartable run, refreshes
  streaming  the pixel rollup kept current from streams of emission files
"""

__version__ = "0.1.0"
