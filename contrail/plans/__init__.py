"""Named jobs of the flights warehouse.

Each job is a function ``(spark, source_dir, ...) -> DataFrame`` that reads
the raw inputs in ``source_dir`` and returns its result. Jobs whose result
is a stored table also write it. The DataFrame-level builders they are made
of (``clean_flights``, ``build_fact_flights`` ...) can be used on their own.
"""
