"""marketlens: product and market analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- declared schemas, readers, writers and SQL over named views.
* ``functions`` -- column expressions: text normalisation, distribution tails.
* ``operators`` -- reusable DataFrame operators (deduplication, distributed
  ranking, quantiles, statistical tests, profiling).
* ``plans``     -- the analysis jobs, one module per subject area.
* ``streaming`` -- incremental versions of jobs that read a growing feed.
"""

__version__ = "0.1.0"
