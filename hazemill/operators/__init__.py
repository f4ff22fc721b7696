"""DataFrame transformations.

The input may be heavily skewed towards one site or the duplicates of one reading. Operators
therefore aggregate before shuffling, and sort or collect a site's rows only after reducing
them to at most one per hour, day or load, so group size is bounded by the time range.
"""
