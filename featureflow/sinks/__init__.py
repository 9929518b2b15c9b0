"""Writers: event tables, feature snapshots, online feature tables, publishing."""
