"""Generic DataFrame transformations for keyed tables, parameterized by column name."""
