"""urbanflow: city traffic and noise analytics on Apache Spark.

The package turns raw per-class road readings, hourly building noise
readings and WKB road/building shapes into map-ready layers, and answers
time-window and value-range questions over them.  Everything is expressed
as DataFrame operations so the same code runs on a laptop and on a cluster.

Layout:
  sources    readers with declared schemas and writers (GeoJSON, GeoParquet, CSV)
  functions  column expressions (measure cleaning, ISO time parsing, WKB, CRS, styling)
  operators  DataFrame -> DataFrame building blocks
  plans      end-to-end jobs that read a folder of tables
  streaming  incremental versions of the layer jobs
"""

__version__ = "0.1.0"
