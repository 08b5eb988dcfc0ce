"""Output sinks: transactional tables, encrypted bundles and CSV."""
