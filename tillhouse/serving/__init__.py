"""Serving layer: paginated results and chart series from the published marts, for APIs and dashboards."""
