"""Schema definitions for the operational and warehouse tables: types, keys and constraints."""
