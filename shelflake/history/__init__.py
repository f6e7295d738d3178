"""Product history: the persisted catalog, price versions, price changes and assortments."""
