"""shelfscan: product-catalogue analytics over captured storefront pages, on Spark.

``shelfscan.catalog`` has one ready-to-run function per query; the building
blocks live in ``operators`` (DataFrame operators), ``functions`` (Column
functions and the per-page element selector), ``sources`` (input tables and the
stored history), ``plans`` (the composite jobs) and ``streaming`` (jobs fed by
the crawl manifest and the capture stream).
"""
