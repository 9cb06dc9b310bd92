"""Ledgerloom: a Spark lakehouse pipeline for a bank's customers, accounts and transactions.

Source CSV files are ingested into *bronze* tables, cleaned into *silver* tables and aggregated
into *gold* marts. Every table is versioned, so changes can be audited and rolled back.
"""

__version__ = "0.1.0"
