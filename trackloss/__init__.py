"""trackloss: fleet-wide estimation of the energy solar plants lose when their trackers get stuck.

The library is a set of ``DataFrame -> DataFrame`` Spark jobs:

* ``sources``    read and clean the raw inputs (telemetry, weather, catalogues, outage records)
                 and write/read the partitioned stage tables of the warehouse;
* ``functions``  column expressions (reading parser, rounding, solar geometry, PV power,
                 polynomial loss models, sensor names);
* ``operators``  the analysis steps: time grid, masking and smoothing, sensor screening and
                 classification, power scenarios, losses, loss modelling and reports;
* ``plans``      end-to-end builds composed from the operators (warehouse, telemetry tables,
                 incremental refresh) and the named jobs, each a function of
                 ``(spark, tables_dir)``;
* ``streaming``  Structured Streaming ingest of telemetry and running daily totals.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
