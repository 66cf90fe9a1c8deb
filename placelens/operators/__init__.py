"""DataFrame operators, one module per theme.

* ``posts`` - population selection, flattening, duplicates and place keys.
* ``text`` - ASCII text, length, word count, grade, hashtags, terms, stop list.
* ``domains`` - suffix rules and first-link domain labels.
* ``metrics`` - per-place and per-state means.
* ``frequencies`` - keyword, hashtag and domain counts; ranking and packing.
* ``census`` - household-weighted income and population.
* ``reports`` - look-ups, profiles, map data sets and drill-downs.
* ``activity`` - time-based views of posting and collection.
* ``approx`` - sketch-based distinct counts, quantiles and top tags.
* ``models`` - correlation and linear model of income on post metrics.
"""
