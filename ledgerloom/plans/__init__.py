"""Business logic as DataFrame transformations, independent of storage paths.

Arguments named ``customers``, ``accounts`` and ``transactions`` are silver tables, ``postings``
is the typed ledger, ``bronze`` is an entity's load history, and ``feed`` is a change feed.
"""
