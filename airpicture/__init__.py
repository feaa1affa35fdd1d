"""Geospatial proximity analytics for air-picture feeds, built on Spark.

The package turns position reports of moving units (aircraft in a flight
simulator) into relative-position tables between opposing sides, answers
controller voice commands against those tables, raises radius alerts and
keeps pictures current from streaming feeds.

Subpackages:

* ``sources``   -- readers for unit reports, commands, reference points and
  raw JSON-lines feed files, each under a declared schema.
* ``functions`` -- column expressions: coordinate parsing, callsign keys,
  geodesic distance, bearing, altitude band and aspect classification.
* ``operators`` -- DataFrame-to-DataFrame jobs: pairing, nearest contact,
  command answering, tripwires, tracks, audits, bullseye pictures.
* ``plans``     -- end-to-end batch jobs that read tables and write results.
* ``streaming`` -- Structured Streaming versions of the pictures.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
