"""Job plans: catalog cleaning, star schema, enrichment, views, analytics, refresh."""
