"""Fleet KPIs for a food-delivery operation, computed with Spark DataFrames.

The package turns nested order records, distance checks, rider working time
and the output tables of a delivery simulator into fleet-day KPIs, sets them
beside simulated results, and recomputes them for the time slices that
simulation runs replayed.

Layout:

* ``sources``    table schemas, the ``Tables`` bundle and the ``Scope`` filter.
* ``functions``  column expressions shared by every measure.
* ``operators``  building blocks: order facts, delivery-grain aggregates,
                 simulator joins, replay windows and data-quality checks.
* ``plans``      complete reports composed from the operators.
* ``streaming``  incremental versions of two monitors.
* ``jobs``       one ``(spark, root)`` entry point per report, run over whole
                 tables with default parameters.
"""

from fleetkpi.sources.tables import Scope, Tables

__all__ = ["Scope", "Tables"]
