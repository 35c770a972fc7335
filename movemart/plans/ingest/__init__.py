"""Raw data ingestion: validated loads, CDC merges, quarantine tables and text extracts."""
