"""Three storage layouts for the same records: a star schema, nested documents and a property graph."""
