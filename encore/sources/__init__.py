"""Store tables: declared schemas, loading, and snapshot writing."""

from encore.sources.tables import STORE_SCHEMAS, STORE_TABLES, Store, declared_schema, load_store, read_table

__all__ = ["STORE_SCHEMAS", "STORE_TABLES", "Store", "declared_schema", "load_store", "read_table"]
