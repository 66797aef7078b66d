"""Packet-trace analytics and congestion forecasting on Spark.

Subpackages:

* ``sources``   - reading trace text and tables, writing reports.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - end-to-end jobs over a folder of input tables.
* ``streaming`` - Structured Streaming forms of the online monitor.
"""

__version__ = "0.1.0"
