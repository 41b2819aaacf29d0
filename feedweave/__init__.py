"""feedweave: turn multiplexed JSON feed envelopes into queryable tables with Spark.

The package is organised the way the data moves:

* ``functions``  - column expressions: JSON coercion, epoch/hour keys, envelope text.
* ``sources``    - reading and writing the topic dump, the landed tables and
                   delimited text tables.
* ``operators``  - DataFrame-to-DataFrame transforms: decode, route, flatten,
                   fetch/gate/assemble, ordered scans and reports.
* ``streaming``  - Structured Streaming jobs: replay-safe ingest and live rollups.
* ``plans``      - runnable jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
