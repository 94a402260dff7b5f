"""gridseries: Spark jobs that turn landed electricity-market documents and
weather message streams into analysis-ready time-series tables.

The package is organised by role:

* ``functions`` - column expressions (code lists, time parsing, landing keys).
* ``operators`` - DataFrame -> DataFrame building blocks (nested-schema tools,
  document normalisation, series alignment, revision picking).
* ``sources`` / ``sinks`` - reading landed objects and writing staged tables.
* ``plans`` - the end-to-end jobs, each a function of ``(spark, folder)``.
* ``streaming`` - Structured Streaming consumers and producers.
"""

__version__ = "0.1.0"
