"""Writers for filtered logs, reports, the blocklist store and the item table."""
