"""Built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables described in ``muletrace.sources.inputs``. Each query builds its dependencies
in scratch space, so no prior run is required. Where a query can be expressed in plain SQL, the reference SQL is in the
sibling module with the ``_sql`` suffix, and the tests compare the two results.
"""
