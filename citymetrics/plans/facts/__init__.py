"""Jobs that aggregate staging data into keyed fact tables and keep them up to date."""
