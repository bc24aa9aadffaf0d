"""DataFrame transformations.

Trips are aggregated by zone and hour before any grouping by zone alone. After that, each zone has
at most one row per hour of the span regardless of trip volume, which prevents skew on the zone key.
"""
