"""Decision support: financial exposure, registered studies, action recommendations and the action ledger."""
