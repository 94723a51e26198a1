"""Table schemas, readers, the snapshot table store and file exports."""
