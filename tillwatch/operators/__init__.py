"""Loss-prevention logic implemented as DataFrame transformations.

Operators expect missing numeric values to be null, not NaN. :mod:`tillwatch.sources` guarantees
this for the data it reads; pass other DataFrames through ``sources.readers.conform_to_schema``
first.
"""
