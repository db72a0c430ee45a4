"""geomood: geotagged-post enrichment and weather geo-referencing on Spark.

The package turns raw social-media statuses, exported view dumps and daily
weather observations into enriched, geo-referenced tables:

* ``geomood.sources``    readers for raw inputs and stored tables
* ``geomood.functions``  column expressions (time, geometry, JSON, text)
* ``geomood.operators``  DataFrame -> DataFrame transformations
* ``geomood.plans``      end-to-end batch jobs and analytic queries
* ``geomood.streaming``  Structured Streaming versions of the jobs

Everything is written with the DataFrame API so that Catalyst can push
filters into the scans, prune columns and plan the shuffles.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
