"""Reporting on the marts: year range filters, chart data, KPI cards and ad hoc SQL."""
