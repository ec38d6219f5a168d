"""riverbank: lakehouse pipelines written as Spark DataFrame jobs.

Modules:

* ``sources`` and ``sinks``: readers and writers (files, catalog tables,
  JDBC, HTTP, JSON landings).
* ``functions``: column expressions shared by the jobs.
* ``operators``: DataFrame-to-DataFrame building blocks (staging models,
  joins, marts, data tests, incremental loads, sensor decoding).
* ``streaming``: Structured Streaming sources, sinks and fan-out.
* ``plans``: the jobs of each flow, each taking a session and a landing
  folder.
"""

__version__ = "0.1.0"
