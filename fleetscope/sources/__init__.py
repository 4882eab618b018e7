"""Reading and writing: input schemas, stored tables, delimited files and live databases."""
