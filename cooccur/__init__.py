"""Co-occurrence analytics on Spark.

Three families of batch jobs share one toolkit of DataFrame functions:

* friend recommendation: rank non-friends by the number of friends they share;
* frequent itemsets and association rules over browsing sessions;
* word frequencies of a text corpus, with optional case folding and
  regular-expression removal.

Every function takes and returns lazy DataFrames, so Catalyst plans the whole
job and adaptive query execution sizes the shuffles at run time.
"""

__version__ = "0.1.0"
