"""sitegap: find under-served (hexagon, cuisine) restaurant markets with Spark.

Listings are cleaned, binned into H3 cells, aggregated per (cell, cuisine), joined to a
postal-code rent index and blended into a 0-100 opportunity ("void") score. Every step is a
lazy DataFrame transform; the jobs in :mod:`sitegap.plans.jobs` wire them to tables on disk.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
