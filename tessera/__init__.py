"""tessera: batch data cleaning, reconciliation and reporting jobs on Spark.

The package is a library of DataFrame transformations:

* ``sources``    readers and writers for the landed tables, files and workbooks
* ``functions``  Column-to-Column parsers and formatters (prices, ranks, dates, JSON)
* ``operators``  reusable DataFrame operators (profiling, deduplication, merges,
                 ordered prefix sums, table changes, layout)
* ``plans``      the composed jobs and reports, one module per subject area
* ``streaming``  Structured Streaming versions of the incremental jobs

Every job takes DataFrames or paths as arguments and returns a DataFrame; nothing
collects data rows to the driver.
"""

__version__ = "0.1.0"
