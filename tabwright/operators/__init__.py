"""DataFrame transformations, parameterized by column name and independent of any specific table."""
