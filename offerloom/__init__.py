"""offerloom: retail customer analytics and offer targeting on Spark.

The package turns membership-retail transaction feeds into conformed facts,
member-by-week features and category profiles, scores members with Spark ML,
ranks offers into campaign layouts and audits the result.  Every operator is
a function from DataFrames to DataFrames, so Catalyst sees whole plans.

Sub-packages:

* ``functions`` - column expressions shared by all operators (weeks, hashes,
  card numbers, top-k, global ranks).
* ``sources``   - reading, validating and writing feeds and tables.
* ``operators`` - the analytic operators, one module per business area.
* ``plans``     - end-to-end jobs that read a folder of tables and compose
  operators into named results.
* ``streaming`` - incremental, restartable merging of late feed deliveries.
"""

__version__ = "0.1.0"
