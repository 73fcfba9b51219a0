"""DataFrame transformations over any number of time series.

Operators are independent of file I/O. Those that need series keys take a
:class:`isotherm.schema.Timeline`, and all can be chained with ``DataFrame.transform``.
"""
