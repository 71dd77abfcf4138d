"""Writers of the lake's stores and the SQL catalog table."""
