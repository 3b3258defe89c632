"""contrail: flight-warehouse ETL and analytics as Spark jobs.

``contrail.functions`` holds column expressions, ``contrail.sources`` readers,
writers and schemas, ``contrail.operators`` DataFrame-to-DataFrame operators,
``contrail.plans`` runnable jobs over a folder of input tables and
``contrail.streaming`` Structured Streaming jobs over a landing folder.
"""

__version__ = "0.1.0"
