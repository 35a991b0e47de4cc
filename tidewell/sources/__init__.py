"""Sources and sinks: raw input tables, versioned published tables, CSV
folders, workbooks and JSON exports."""
