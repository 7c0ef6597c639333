"""DataFrame transformations that process all tenants and segments at once."""
