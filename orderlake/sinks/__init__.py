"""Writers: CSV folders, catalog tables, warehouse tables and indexed CSV."""
