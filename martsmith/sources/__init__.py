"""Reading and writing tables: declared schemas, landing folders, stores, CSV and JDBC."""
