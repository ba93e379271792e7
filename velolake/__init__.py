"""velolake: a Spark-native star-schema lake for bicycle-hire journeys.

The package turns three raw inputs -- journey extract lines, the docking-station
list and daily-weather documents -- into five lake tables (one fact, four
dimensions), loads them into Spark catalog tables, checks them, and answers
demand, distance, weather, fleet and network questions over them.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters and prune columns down to the scans
and whole-stage codegen covers the hot paths.  I/O lives at the edges
(``velolake.sources``); table layouts live in ``velolake.schemas``.
"""

__version__ = "0.1.0"
