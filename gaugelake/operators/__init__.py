"""DataFrame-to-DataFrame transformations.

Most are lazy and only build a query plan. Those that estimate the size of a lookup table or
materialize a reused aggregate run that step eagerly when called.
"""
