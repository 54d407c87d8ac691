"""Writers: catalog tables and snapshots, JSON/CSV/text files and message topics."""
