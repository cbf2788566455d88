"""Customer, product, store, inventory and basket analytics beyond the five management reports."""
