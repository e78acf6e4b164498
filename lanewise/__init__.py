"""lanewise: supply-chain and marketplace analytics on Spark DataFrames.

Layers:

* ``lanewise.sources``   reading the raw extracts with declared schemas, file conversions, sinks.
* ``lanewise.functions`` column expressions (timestamp parsing, whole-day arithmetic, week labels,
  text normalisation) that stay inside whole-stage code generation.
* ``lanewise.operators`` DataFrame operators: fusion, KPIs, exploration profiles, weekly series,
  diagnostics, forecasting, evaluation, text mining, topics.
* ``lanewise.plans``     named jobs ``(spark, data_dir) -> DataFrame`` that read the tables and run
  one analysis end to end.
* ``lanewise.streaming`` incremental ingest (Structured Streaming and batch merges).
"""

__version__ = "0.1.0"
