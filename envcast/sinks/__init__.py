"""Writers for the enriched hourly table: CSV folders, catalog tables and JDBC."""
