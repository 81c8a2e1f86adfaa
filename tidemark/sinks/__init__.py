"""Writers: CSV folders, catalog tables, partitioned layouts and JDBC tables."""
