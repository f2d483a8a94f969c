"""Writers for catalog tables, text files and JDBC databases."""
