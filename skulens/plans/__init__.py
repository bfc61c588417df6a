"""Jobs over a folder of named tables: each reads what it needs with
``read_table`` and returns a lazy DataFrame."""
