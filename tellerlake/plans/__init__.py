"""Banking jobs. Logic is written as DataFrame transformations, which `@job` binds to tables in a data directory."""
