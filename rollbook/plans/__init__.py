"""Jobs that chain sources and operators: extract, load, stage, build, refresh and purge."""
