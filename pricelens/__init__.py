"""pricelens: product price comparison across online retailers, on Spark.

The library turns captured retailer web pages into raw listings, cleans the
listings (currencies, capacities, model and processor names, missing
specifications, cheapest offer per product and day) and computes price
statistics, all as DataFrame transforms that run on a Spark cluster.

Subpackages:

* ``functions`` - column expressions for single values (prices, capacities,
  model and processor text, card titles and bullets) and the small HTML
  helper used inside Arrow tasks.
* ``sources``   - declared schemas, table readers, CSV landing files, sinks and
  the visited-URL ledger.
* ``operators`` - DataFrame transforms: HTML selection, per-site extraction,
  crawl bookkeeping, cleaning steps and statistics.
* ``plans``     - whole jobs of ``(spark, data_dir)`` that read the tables and
  return a result DataFrame.
* ``streaming`` - resumable Structured Streaming versions of extraction and
  crawl status.
"""

__version__ = "0.1.0"
