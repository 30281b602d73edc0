"""Reusable DataFrame operators.

* ``joins``      - as-of joins, star joins and enrichment, daily-rate and
  normalised lookups, orphan keys, cohort restriction;
* ``timeseries`` - date spines, zero-filling, forward fill, rolling means;
* ``keys``       - gap-free surrogate keys, distinct-on;
* ``profiling``  - column profiles, quantiles, histograms, rule checks;
* ``checks``     - generic quality rules: value counts, format census, parse
  failures, NULL, uniqueness, pattern and range checks, reconciliation,
  row counts, layer validation;
* ``ranking``    - ordered top-k with a rank column;
* ``similarity`` - customer/product interactions and item-item cosine;
* ``forecast``   - moving-average demand forecasts, their errors, train/test split.
"""
