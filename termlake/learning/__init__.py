"""Models trained on the catalog, dictionaries and service call logs."""
