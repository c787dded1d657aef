"""Entry points for every job and report, each taking a Spark session and a folder of input tables.

Jobs that write output use a new folder under ``spark.checkpoint.dir``, which exists for the lifetime of the
application. To keep their outputs, call them through ``moundcast.plans`` or ``moundcast.streaming``.
"""
