"""Retail warehouse and analytics on Spark.

The package turns the raw files of a marine-equipment retailer (sales lines,
catalogue lines, CRM records, import costs and a USD/BRL quote feed) into a
bronze -> silver -> gold star schema, checks every layer, costs each sale at
the price and exchange rate in force on its date, and reports profit, demand
forecasts and product similarity.  Every job is a DataFrame plan that Spark
partitions and shuffles; nothing is collected to the driver.

Sub-packages:

* ``functions`` - column expressions (parsing, cleaning, labels);
* ``sources``   - readers, writers and the versioned table store;
* ``operators`` - reusable DataFrame operators (as-of join, densify, rolling
  windows, profiling, similarity, forecasting);
* ``plans``     - the warehouse builders, reports and checks, and the named
  jobs that run them from a folder of raw tables;
* ``streaming`` - Structured Streaming and incremental (merge) loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
