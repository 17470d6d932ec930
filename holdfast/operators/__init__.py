"""DataFrame-to-DataFrame transformations.

A single merchant, key or group of duplicates may account for a large share of a table. The
operators handle this data skew in three ways:

* they aggregate before shuffling, which collapses duplicates on the map side;
* they join raw rows through :mod:`~holdfast.operators.skew`, which splits hot keys;
* they use a plain window only when the date range bounds the partition size, such as one row per
  merchant and day, and use :mod:`~holdfast.operators.ordered` otherwise.
"""
