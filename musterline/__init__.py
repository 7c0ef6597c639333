"""Multi-tenant audience segmentation on Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources``
table readers and writers. ``plans``, ``reports``, ``models`` and ``streaming`` compose these
into jobs, each of which can be called as ``job(spark, data_dir, work_dir=None)``.
"""
