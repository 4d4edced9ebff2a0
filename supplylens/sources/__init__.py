"""Reading, validating and exposing the five supply tables."""

from supplylens.sources.tables import (
    SupplyTables,
    load_table,
    load_tables,
    register_views,
    table_profile,
)

__all__ = ["SupplyTables", "load_table", "load_tables", "register_views", "table_profile"]
