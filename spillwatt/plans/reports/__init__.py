"""KPIs, breakdowns and rankings."""
