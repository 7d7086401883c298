"""Spark jobs for a sales data warehouse, its reports and weekly forecasts."""
