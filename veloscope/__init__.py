"""veloscope: measure cycling infrastructure per area from OpenStreetMap-style road tables.

The library holds every area and every road as Spark DataFrames and runs one plan keyed by
``area_id``: roads are assembled from node references, joined to area polygons on a grid of
cells, clipped, measured on the WGS84 ellipsoid, classified into cycle facilities from their
tags and aggregated into one indicator row per area.
"""

__version__ = "0.1.0"
