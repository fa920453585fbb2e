"""Report jobs: each ``job(spark, tables_dir)`` reads the stored tables under
``tables_dir`` and returns one lazy DataFrame.

Jobs evaluate at the instant in the Spark conf ``orderlens.asOf`` (default
:data:`orderlens.config.DEFAULT_AS_OF`) in the zone ``orderlens.timeZone``.
"""
