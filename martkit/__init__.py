"""martkit: warehouse reporting and load jobs expressed as Spark DataFrame plans.

Three families of jobs share one set of operators:

* sales reporting against effective-dated unit prices (``martkit.plans.sales``),
* geography level tables turned into parent-child hierarchies (``martkit.plans.hierarchy``),
* full and incremental loads of order headers and items from daily extracts
  (``martkit.plans.loads``), with audits, change feeds and stored models.

Everything is lazy DataFrame code on built-in Spark operators; jobs that must
persist results write parquet tables under the session's shared folder.
"""

__version__ = "0.1.0"
