"""Raw export readers, raw landing and the layered table store."""
