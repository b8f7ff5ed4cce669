"""Jobs that maintain, backfill and repair the SCD Type 2 customer and product histories."""
