"""DataFrame -> DataFrame operators: cleaning, marts, dashboards, star schema, quality, models, landing."""
