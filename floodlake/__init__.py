"""floodlake: a Spark-native catalog, search and evaluation engine for flood inundation maps.

The package turns a bucket listing of loosely written metadata documents into a typed
catalog, simplifies and tiles flood extents, answers map and search queries over the
catalog, and scores model flood rasters against benchmark rasters.  Every job is a
``DataFrame -> DataFrame`` transformation; nothing is collected to the driver.
"""

__version__ = "0.1.0"
