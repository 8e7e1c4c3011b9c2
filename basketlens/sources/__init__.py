"""Reading, registering, storing and exporting shop tables."""

from basketlens.sources.shop_tables import read_shop_table, read_shop_tables

__all__ = ["read_shop_table", "read_shop_tables"]
