"""Table schemas, table loading, validated loads and file exports."""
