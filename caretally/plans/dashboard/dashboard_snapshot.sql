SELECT * FROM dashboard_panels
