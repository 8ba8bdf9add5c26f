"""Batch jobs and reports, one package per domain.

A job is a function ``(spark, source, ...)``. ``source`` is a directory of tables named ``NAME.parquet``. Jobs that
persist their result also take ``output``, the location of a :class:`~tarnworks.sources.store.Store`; if it is
omitted, they publish to a new directory in the cluster's shared scratch space. The steps of each job are plain
DataFrame-to-DataFrame transformations in the same module.
"""
