"""Retail sales ingestion and analytics on Spark.

Monthly sales files from branch feeds are validated, deduplicated and
repaired into a typed sales fact, each load attempt is logged, and the fact
answers questions on revenue against target, growth, rankings, discounts,
returns, customers and pipeline health. Everything is DataFrame code that
Catalyst plans and the cluster runs.

Subpackages:

* ``functions`` - column expressions (exact rounding, strict parsing, text repair);
* ``sources``   - stored tables, drop files (CSV) and staged CSV loads;
* ``operators`` - DataFrame-to-DataFrame transforms and reports;
* ``plans``     - named jobs over a warehouse folder and the load pipeline;
* ``streaming`` - the drop-file stream and its running aggregates.
"""

__version__ = "0.1.0"
