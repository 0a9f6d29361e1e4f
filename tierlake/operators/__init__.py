"""Generic DataFrame transformations, independent of the business domain and the storage layer."""
