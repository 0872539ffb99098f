"""Writers for files, catalog tables and keyed tables. These writers never delete data."""
