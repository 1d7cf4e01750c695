"""panelkit: build, document, check and publish entity-by-year indicator panels on Spark.

The library turns raw provider deliveries of emissions, energy and population
figures into one published country-by-year panel.  Every step is a plain
``DataFrame -> DataFrame`` (or ``Column -> Column``) function so that steps
chain with ``DataFrame.transform`` and Catalyst sees one declarative plan.

Sub-packages:

* ``sources``    declared schemas, table readers, file sinks and the dataset catalog
* ``functions``  column expressions (name normalisation, text, arithmetic, formatting)
* ``operators``  DataFrame operators (ingest, observations, groups, indicators, metadata, checks)
* ``plans``      whole jobs wired from operators, addressed by name
* ``streaming``  Structured Streaming versions of the observation and lateness jobs
"""

__version__ = "0.1.0"
