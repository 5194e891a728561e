"""voltaic: data-centre energy and utilisation telemetry on Apache Spark.

The package turns raw collector output (agent line protocol, metric scrapes,
series exports, facility polls and grid histories) into one vocabulary of
``server`` and ``facility`` measurements: counter deltas, rates, busy
fractions, joules and kilowatt-hours, with server and pod identity attached.

Layout:

* ``voltaic.sources``   readers that parse landed raw tables, and sinks
* ``voltaic.functions`` column expressions shared by the operators
* ``voltaic.operators`` composable ``DataFrame -> DataFrame`` building blocks
* ``voltaic.plans``     end-to-end batch jobs built from the operators
* ``voltaic.streaming`` Structured Streaming forms of the stateful jobs
"""

__version__ = "0.1.0"
