"""strata: a PySpark engine for landing paged JSON API data in a layered lake.

Raw API responses and fetched records land in *bronze*; refined, typed and
derived views are promoted to *silver*.  Everything is expressed as Spark
DataFrame plans so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``sources``    - table reading with declared schemas, the REST data source.
* ``functions``  - column expressions: strict date/time parsing, JSON field
  typing, derived short-volume measures.
* ``operators``  - reusable DataFrame -> DataFrame operators: latest row per
  key, insert-only merges, cursor-chain walking, profiling, validation.
* ``plans``      - end-to-end jobs over the market tables (bronze to silver,
  reports, audits).
* ``streaming``  - Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
