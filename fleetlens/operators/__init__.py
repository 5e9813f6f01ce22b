"""DataFrame operators: staging, marts, anomaly alerts, forecasts, dashboard
views, service views, quality rules, loads and landing-file loading."""
