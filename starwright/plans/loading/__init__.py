"""Jobs that load the CSV extract into staging and build the dimensions, facts and marts."""
