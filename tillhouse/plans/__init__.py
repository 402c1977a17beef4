"""The warehouse's batch jobs: source files to raw layer, raw to silver star schema, silver to gold marts."""
