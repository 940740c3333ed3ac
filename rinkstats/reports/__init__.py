"""Reports. Most take a :class:`~rinkstats.tables.Tables`, so they run on stored tables or on feeds.

Each fact table is aggregated to one row per player or team before joining. This prevents join
fan-out from inflating sums and avoids skewed join keys.
"""
