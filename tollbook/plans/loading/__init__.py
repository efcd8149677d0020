"""CSV ingestion and export: typed loads, atomic full reloads and dataset exports."""
