"""agrilens: crop analytics on Spark.

The package turns district-level crop records into dashboard figures,
rankings, maps, table profiles, crop recommendations and rule-based chat
answers. Every operator is a function from DataFrames to a DataFrame, so
Catalyst plans the whole job and nothing passes through the driver.

Layout:

* ``agrilens.functions``  column expressions (rounding, labels, scaling, ...)
* ``agrilens.sources``    readers, cleaners and writers of the stored tables
* ``agrilens.operators``  relational operators over the crop table
* ``agrilens.plans``      composite jobs (dashboard, reports, profiling, models)
* ``agrilens.streaming``  incremental versions of the row-wise jobs
* ``agrilens.jobs``       one ``(spark, data_dir)`` entry point per query
"""

__version__ = "0.1.0"
