"""Dashboard figures: KPI cards, four charts and the list of recent contracts."""
