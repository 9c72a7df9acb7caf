"""The entity graph of suppliers, warehouses, customer segments, products, regions and inventory."""
